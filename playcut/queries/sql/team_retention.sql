-- uses: play_events
WITH cohorts AS (
    SELECT role, min(event_date) AS cohort_date FROM play_events WHERE is_first_enter GROUP BY role
), followed AS (
    SELECT cohort_date, bool_or(is_team AND event_date = cohort_date) AS teamed,
        bool_or(event_date = cohort_date + 1) AS day1, bool_or(event_date = cohort_date + 7) AS day7
    FROM cohorts JOIN play_events USING (role)
    GROUP BY role, cohort_date
)
SELECT cohort_date, teamed, count(*) AS n_roles, count(*) FILTER (day1) AS n_day1, count(*) FILTER (day7) AS n_day7
FROM followed
GROUP BY cohort_date, teamed
