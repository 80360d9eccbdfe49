"""Small edge-case tables with ties, nulls, name collisions, boundary values and malformed text.

All data is synthetic, including the corrupted documents and reports.
"""

import json
import random
from datetime import datetime
from decimal import Decimal

from ladderlake.schemas import STATS
from tests.helpers import day, make_document, make_index_page_row

INT_MAX = 2**31 - 1

CATALOG_NAMES = [
    *[
        "Twin",
        "twin♀",
        " TWIN♂ ",
        "ヌゾペラ",
        " ",
        "zavu-hobra",
        "zavu-ho-bra",
        '"quo,ted"',
    ],
    *["x" * 101, "mr. fée", *[f"beast-{i}" for i in range(56)]],
]
RANKED_NAMES = [
    *[
        "twin",
        "Twin ",
        "",
        "???",
        "zavu hobra",
        "mr. fée",
        "ho'bra mk2x",
        "stranger",
        None,
    ],
    *[f"beast-{i}" for i in range(48)],
]
FORMATS = ["gen9ou", "gen9ou", "GEN9OU", "gen9uu", " gen9uu", 'cup,"é"\nlite', "", None]
MONTHS = [
    *["2024-11", "2024-12", "2025-01", "2025-02", "2025-05", "2025-06", "2025-07"] * 3,
    *["2019-12", "2026-01", "2023-13", "2024/07", "2025-07\n", "", None],
]
USAGES = "0 0.0001 0.5 0.9999 1 1.5 4.9999 5 9.9999 10 10.5 19.9999 20 30 30.05 100 100".split()
RANKS = [*range(1, 7), 1, 2, 10, 11, 20, 21, 100, 101, 756, 0, -3, None]
TYPES = ["grass", "fire", "Fire", "water", "éther", "", None]
TIMES = [
    None,
    datetime(2025, 12, 7),
    datetime(2025, 12, 6, 23, 59, 59, 999999),
    day(10),
    day(9.5),
]
# This timestamp falls in the daylight saving time gap of the test session's time zone.
TIMES.append(datetime(2025, 3, 9, 2, 30, 0, 123456))


def _generate_catalog(rng):
    boundary_ids = [-1, 0, 151, 152, 251, 252, 386, 493, 649, 721, 809, 905, 906, 2**40]
    ids = boundary_ids + list(range(1, len(CATALOG_NAMES) - len(boundary_ids) + 1))

    def generate_measurement():
        return None if rng.random() < 0.04 else rng.choice([0, 3, 7, 25, 999])

    creatures = [
        (
            creature_id,
            name,
            generate_measurement(),
            generate_measurement(),
            generate_measurement(),
            -1,
            rng.choice([True, None]),
            rng.choice(TIMES),
        )
        for creature_id, name in zip(ids, CATALOG_NAMES)
    ]
    types, stats, abilities, moves = [], [], [], []
    for creature_id in [*ids, 7001, 7002]:
        for slot in rng.sample(range(1, 5), rng.choice([0, 1, 1, 2, 2, 3])):
            types.append(
                (creature_id, rng.choice([slot, None]), rng.choice(TYPES), slot)
            )
        base_stat = rng.choice([0, 58, 75, 87, 100, 100, 120])
        for name in rng.sample(
            [*STATS.values(), "HP"], rng.choice([0, 1, 6, 7, 7, 7, 7])
        ):
            stats.append(
                (
                    creature_id,
                    name,
                    rng.choice([base_stat] * 8 + [base_stat + 9, None]),
                    0,
                )
            )
        abilities += [
            (creature_id, 4, rng.choice(["bask", "y" * 101, None]), None, s)
            for s in (1, 2)
        ]
        for move_id in (
            range(40) if creature_id == 2 else rng.sample(range(12), rng.randrange(8))
        ):
            for method in rng.sample(
                ["level", "manual", "m" * 51], rng.choice([1, 1, 2])
            ):
                moves.append(
                    (
                        creature_id,
                        move_id,
                        rng.choice([None, f"move-{move_id}", "Zap"]),
                        method,
                        0,
                    )
                )
    return {
        "creatures": creatures,
        "creature_types": types,
        "creature_stats": stats,
        "creature_abilities": abilities,
        "creature_moves": moves,
    }


def _generate_usage(rng, out_of_range):
    usages = [*map(Decimal, USAGES), None]
    if out_of_range:
        usages += map(Decimal, ["-0.0001", "100.0001", "9999.9999"])
    return [
        (
            i * 3,
            (
                "twin"
                if rng.random() < 0.15
                else rng.choice(RANKED_NAMES[: rng.choice([14, 99])])
            ),
            rng.choice(FORMATS),
            rng.choice([rng.choice(usages), Decimal(rng.randrange(300_000)) / 10_000]),
            rng.choice([-INT_MAX - 1, INT_MAX]) if i % 400 == 7 else rng.choice(RANKS),
            rng.choice(MONTHS),
            rng.choice([None, 0, 17, 2**40]),
            rng.choice(TIMES),
        )
        for i in range(1, 1500)
    ]


def _generate_teams(rng):
    team_cores = [RANKED_NAMES[start : start + 4] for start in (0, 4, 9, 12, 20)]
    teams = []
    for team_id in range(400):
        members = rng.choice(team_cores)[: rng.randrange(8)] + rng.choices(
            RANKED_NAMES, k=2
        )
        members = (
            []
            if team_id % 50 == 0
            else RANKED_NAMES[9:15] if team_id % 9 == 0 else members
        )
        slots = rng.sample(members + [None] * (6 - len(members)), 6)
        team_hash = rng.choice([f"{team_id:064x}"] * 8 + ["same", "h" * 65, None])
        metrics = [rng.choice([None, 0, 3, 1500, INT_MAX]) for _ in range(3)]
        teams.append(
            (
                team_id,
                team_hash,
                *slots,
                rng.choice(FORMATS),
                *metrics,
                rng.choice(TIMES),
            )
        )
    return teams


def _documents(rng):
    overrides = [
        *[{}] * 12,
        {"height": None, "base_experience": None},
        {"stats": [], "abilities": []},
        {"weight": "69"},
        {"weight": INT_MAX + 1},
        {"height": 7.0},
        {"name": "n" * 101},
        {"abilities": None},
        {"stats": "[]"},
    ]
    rows = []
    for fetch_id in range(1, 120):
        creature_id = rng.choice(
            [1, 1, 1, 2, 3, 4, 151, 2**40, 7001, 8000, 8001, 70_000, 2**62]
        )
        types = rng.sample(TYPES, rng.randrange(4))
        payload = make_document(
            creature_id, rng.choice(["twin", "stranger", "Beast-1"]), types, fetch_id
        )
        text = json.dumps(payload | rng.choice(overrides), indent=rng.choice([None, 1]))
        text = rng.choice(
            [text] * 12 + [text[:-9], f"[{text}]", "", "null", "<html>", None]
        )
        rows.append((fetch_id, day(rng.randrange(4)), rng.randrange(9), text))
    return rows + rng.sample(rows, 15)


def _reports(rng, out_of_range):
    usages = [*USAGES, "12.345649996", "+7.5%", "n/a", "1,234", "nan", "5 ", ".5"]
    if out_of_range:
        usages += ["-2.00005", "9999.99994"]
    rows = []
    for report_id in range(1, 60):
        lines = [
            " Total battles: 840",
            " | 9 | Early | 1% | 1 | 1% |",
            " | Rank | Creature | % |",
        ]
        for _ in range(rng.randrange(14)):
            name = rng.choice(
                [*RANKED_NAMES[:8], *RANKED_NAMES[9:14], "Newcomer", "É" * 100]
            )
            rank = rng.choice(RANKS)
            count = rng.choice([5, 17, 17, 2**63])
            line = f" | {rank} |\t{name} | {rng.choice(usages)}% | {count} | 2.5%"
            lines.append(
                rng.choice([line, line + " | 6 |", line + " | 6 |", line[:-7]])
            )
        noise_lines = [
            "Total battles: " + "9" * 25,
            "Total battles: none",
            "+ --- +",
            "| Rank | Creature",
        ]
        noise_lines += [
            "| 1 | unfit | 9999.99995% | 1 | 1% |",
            f"| 1 | {'u' * 101} | 1% | 1 | 1% |",
        ]
        lines.insert(rng.randrange(len(lines) + 1), rng.choice(noise_lines))
        text = rng.choice(["\n", "\r\n"]).join(lines)
        month = rng.choice(
            ["2025-07", "2025-07", "2025-08", "2025-03", "2024-12", "2023-13"]
        )
        name = rng.choice(
            ["gen9ou"] * 5 + ["gen9uu", "GEN9OU", "cup-1695", "f" * 51, "a/b", ""]
        )
        path = f"{month}/{name}-" + rng.choice(
            ["1695.txt"] * 9 + ["1500.txt", "1695.txt\n"]
        )
        rows.append(
            (
                report_id,
                day(rng.randrange(8, 12)),
                path,
                rng.choice([text] * 9 + ["", None]),
            )
        )
    return rows + rng.sample(rows, 8)


def generate_edge_case_tables(seed=1, out_of_range=True):
    """Generate rows for every input table. With ``out_of_range=False``, the usage quality check passes."""
    rng = random.Random(seed)
    pages = [
        make_index_page_row(1, "2024-12", "2025-07", "2025-07", "2023-13"),
        make_index_page_row(2, "2025-08", "2025-03"),
        make_index_page_row(2, "2025-08", "2025-03"),
        (3, day(0), None),
        (
            4,
            day(0),
            "<!-- <a href='2030-01/'> --><A class=x\n HREF = '2022-02/'><a href='2031-01'>",
        ),
    ]
    return {
        **_generate_catalog(rng),
        "usage_stats": _generate_usage(rng, out_of_range),
        "team_compositions": _generate_teams(rng),
        "creature_docs": _documents(rng),
        "usage_reports": _reports(rng, out_of_range),
        "index_pages": pages,
    }
