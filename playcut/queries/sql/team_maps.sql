-- uses: map_counter
SELECT map_code, n_enters FROM map_counter WHERE n_enters BETWEEN 2 AND 6
