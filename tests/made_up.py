"""Log and segment generators for tests. All roles, chat messages and data corruption are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.helpers import create_df

UPGRADE = "5300125"
ENTER = "5300055"
LEAVE = "5300060"
LOGIN = "5300010"
GIFT, CHAT, ECHO = "5300180", "5300170", "5300002"
LOOKUP = {
    UPGRADE: [0],
    ENTER: [2],
    LEAVE: [0],
    LOGIN: [0],
    CHAT: [0],
    GIFT: [0, 2],
    ECHO: [-1, 1, 1, 2**31 - 1],
}
START = datetime(2016, 3, 1)
START_MS = 1456790400000
SEQUENCE_SCHEMA = "segment_id bigint, kind string, role string, mark string, codes array<string>, start_ms bigint"

_NOISE_FRAGMENTS = [
    ",",
    ",,",
    ",,,",
    "]",
    "[",
    "@",
    " ",
    "\t",
    "\u00a0",
    "\u2028",
    "\x85",
    "\x01",
    "113",
    "042",
    "٣",
    "界",
    "😀",
]


def make_log_line(second, code, params, family="PLAYER"):
    return f"{START + timedelta(seconds=second)} [gs01][scene]INFO|{family}|[{code}] {params}"


def enter(second, role, map_code, first=False, map_id=2001):
    return make_log_line(
        second,
        ENTER,
        f"{int(first)}@acct,,1,,{role},,10,20,,3,,1001,,{map_id},,{map_code}",
    )


def leave(second, role, map_code):
    return make_log_line(second, LEAVE, f"{role},,gate,,2001,,{map_code}")


def make_upgrade_line(second, role, grade):
    return make_log_line(second, UPGRADE, f"{role},,{grade},,3")


def make_chat_line(second, role, text="hello"):
    return make_log_line(second, CHAT, f"{role},,world,,{text}")


def generate_game_log(seed, n_lines=500, n_seconds=300, pace=1):
    """Generate out-of-order lines with many timestamp ties and duplicates, skewed so one role has over a third of them."""
    rng = random.Random(seed)
    roles = (
        ["7000000001"] * 30
        + [f"300000{n}" for n in range(6)] * 7
        + [f"0400000{n}" for n in range(6)]
    )
    lines = []
    while len(lines) < n_lines:
        second = rng.randrange(n_seconds)
        role = rng.choice(roles)
        map_code = rng.choice(
            ["town", f"run{second // 15}", f"run{second // 15}", f"run{second // 15}"]
        )
        second *= pace
        candidate_lines = [
            enter(
                second,
                role,
                map_code,
                first=rng.random() < 0.1,
                map_id=rng.randrange(2001, 2004),
            ),
            leave(second, role, map_code),
            make_upgrade_line(second, role, rng.randrange(2, 6)),
            make_chat_line(second, role),
            make_log_line(second, rng.choice([LOGIN, UPGRADE, "5309999"]), role),
            make_log_line(second, GIFT, f"{role},,rose,,{rng.choice(roles)}"),
            make_log_line(
                second,
                "5300586",
                f"SellerId={role} BuyerId={rng.choice(roles)} Price={second}",
                "SALE",
            ),
            rng.choice([None, "", "at Scene.tick(Scene.java:7)", *lines[-3:]]),
        ]
        lines += rng.choices(candidate_lines, [5, 5, 4, 5, 2, 1, 1, 1])
    return lines


def generate_malformed_log(seed, n_lines=1500):
    """Generate lines in every log format, most of them truncated, concatenated or injected with noise characters."""
    rng = random.Random(seed)

    def generate_base_line():
        role = rng.choice(
            [
                "1234567",
                "0000000",
                "0123456789",
                "123456789012",
                "1234567890123",
                "123456",
            ]
        )
        sale_code = rng.choice(["5300585", "5300586"])
        return rng.choice(
            [
                enter(5, role, "m1", first=True),
                make_log_line(
                    5,
                    rng.choice([GIFT, ECHO, "5300210", "5309999"]),
                    f"{role},,{role},,{role}",
                ),
                make_log_line(5, "5300210", f"{role},,9").replace(
                    "[scene]", "[scene][bank]"
                ),
                make_log_line(
                    5, "5300510", f"reward playerId=12 playerId={role} points=3"
                ),
                make_log_line(5, "5300581", f"open {role} slot2"),
                make_log_line(
                    5, sale_code, f"{role},,7,,9", rng.choice(["PLAYER", "PLAYERS"])
                ),
                make_log_line(
                    5,
                    sale_code,
                    f"PlayerId={role} SellerId={role} BuyerId=7654321",
                    "SALE",
                ),
                make_log_line(
                    5,
                    rng.choice([GIFT, "5300210"]),
                    "".join(rng.choices([",", ",,", "113", role], k=3)),
                ),
                "2016-{:02}-{:02} {:02}:{:02}:{:02}".format(
                    *rng.choices([0, 2, 13, 24, 30, 60, 99], k=5)
                )
                + make_upgrade_line(5, role, 2)[19:],
            ]
        )

    def corrupt_line(line):
        for _ in range(rng.randrange(3)):
            offset = rng.choice([0, len(line), len(line), rng.randrange(len(line) + 1)])
            noisy_line = line[:offset] + rng.choice(_NOISE_FRAGMENTS) + line[offset:]
            line = rng.choice(
                [noisy_line] * 4 + [line[:offset], line[:offset] + generate_base_line()]
            )
        return line

    return [corrupt_line(generate_base_line()) for _ in range(n_lines)]


def code_sequences(seed, n_segments=60, n_codes=4, longest=9):
    """Generate rows matching `SEQUENCE_SCHEMA`, skewed so one role has about half of them."""
    rng = random.Random(seed)
    codes = [f"53000{n:02}" for n in range(n_codes)]
    return [
        (
            *(
                segment_id,
                rng.choice(["personal", "team"]),
                rng.choice(["71", "71", "32", "33"]),
                "1",
            ),
            *(rng.choices(codes, k=rng.randint(1, longest)), rng.randrange(20)),
        )
        for segment_id in range(n_segments)
    ]


def create_lookup_df(spark, lookup=LOOKUP):
    return create_df(spark, lookup.items(), "code string, positions array<int>")


def format_lookup_entries(lookup=LOOKUP):
    return [
        f"{code},{position}"
        for code, positions in lookup.items()
        for position in positions
    ]


def create_log_df(spark, lines, first_id=0):
    """Create a log DataFrame with sequential line IDs and 100 lines per source file."""
    rows = [
        (
            line_id,
            f"file{line_id // 100}",
            f"gs{line_id // 100 % 2}",
            START.date() + timedelta(line_id // 100 * 3),
            line,
        )
        for line_id, line in enumerate(lines, first_id)
    ]
    return create_df(
        spark,
        rows,
        "line_id bigint, file_name string, server_name string, delivered_on date, line string",
    )
