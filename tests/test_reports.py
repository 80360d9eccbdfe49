"""Test report and index page parsing against pure-Python reference parsers.

All inputs are synthetic, and many are deliberately malformed.
"""

import random
import re
import string
from collections import Counter
from decimal import ROUND_HALF_UP, Context, Decimal
from html.parser import HTMLParser

import pytest

from ladderlake.ingest.index import index_months
from tests.helpers import assert_same_rows, day, report, make_dataframe

HEADER = "| Rank | Creature | Usage % |"
INTEGER_STRINGS = [
    "1",
    "+2",
    "-3",
    "0" * 30 + "4",
    "2147483648",
    "9" * 19,
    "1.0",
    "1_0",
    "1,234",
    "٣",
    "",
]
PERCENTAGE_STRINGS = [
    *["41.20775%", "5", "-0.000000005%%", "+1." + "3" * 60, "999999999999.999999994"],
    *[
        "999999999999.999999995",
        "9" * 50,
        "5 %",
        "%5",
        ".5",
        "5.",
        "1e2",
        "nan",
        "n/a",
        "%",
    ],
]


def parse_integer(cell, bits):
    is_valid = re.fullmatch("[+-]?[0-9]+", cell) and -(2 ** (bits - 1)) <= int(
        cell
    ) < 2 ** (bits - 1)
    return int(cell) if is_valid else None


def parse_percentage(cell):
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", cell.rstrip("%")):
        return None
    value = Decimal(cell.rstrip("%")).quantize(
        Decimal("1e-8"), ROUND_HALF_UP, Context(prec=99)
    )
    return value if abs(value) < 10**12 else None


def parse_report_reference(text):
    total_battles, in_table = 0, False
    for line_number, line in enumerate(text.split("\n"), start=1):
        line = line.strip(string.whitespace)
        if "Total battles:" in line and (digits := re.search("[0-9]+", line)):
            total_battles = parse_integer(digits[0], 64)
        cells = [cell.strip(string.whitespace) for cell in line.split("|")[1:6]]
        if in_table and line.startswith("|") and len(cells) == 5:
            rank, name, usage, count, share = cells
            row = (
                parse_integer(rank, 32),
                name.lower(),
                parse_percentage(usage),
                parse_integer(count, 64),
                parse_percentage(share),
            )
            if None not in row:
                yield line_number, "cup", "2025-07", *row, total_battles
        in_table = in_table or line.startswith("| Rank | Creature")


def generate_report_line(rng):
    if rng.random() < 0.3:
        battle_count_lines = [
            "Total battles: 8,400",
            "3 Total battles: 9",
            "Total battles:",
            "total battles: 2",
        ]
        return rng.choice(
            [
                *battle_count_lines,
                "Total battles: " + "9" * 20,
                HEADER,
                HEADER,
                "|Rank|Creature",
                "",
            ]
        )
    name = rng.choice(
        ["Iron Crab", "", "ÉCLAIR\u00a0", "Total battles: 77", "a\u2028b", "x\ry"]
    )
    cells = [
        rng.choice(INTEGER_STRINGS + ["7"] * 20),
        name,
        rng.choice(PERCENTAGE_STRINGS + ["1.5%"] * 20),
        rng.choice(INTEGER_STRINGS + ["7"] * 20),
        rng.choice(PERCENTAGE_STRINGS + ["1.5%"] * 20),
        "ignored",
    ]
    padded_cells = [
        rng.choice(["", " ", "\t\x0b"]) + cell + rng.choice(["", " \x0c"])
        for cell in cells
    ]
    return rng.choice(["|", " |", "\t|", "x|"]) + "|".join(
        padded_cells[: rng.choice([4, 5, 6, 6])]
    )


class MonthLinkParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.counts = Counter()
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        href = next((value or "" for name, value in attrs if name == "href"), "")
        if tag == "a" and re.fullmatch("[0-9]{4}-[0-9]{2}/", href):
            self.counts[href[:-1]] += 1


HTML_FRAGMENTS = [
    *[
        '<a href="M/">',
        "<A HREF='M/'>",
        '<a\n href = "M/"\tclass=x>',
        "<a href=M/>",
        '<a href="M/"/>',
    ],
    *[
        '<a title="a > b" download href="M/">',
        '<a class="x"href="M/">',
        '<a hreflang="en" href="M/">',
    ],
    *[
        '<a href="M">',
        '<a href="M/ ">',
        '<a href="/old/M/">',
        '<a href="M-extra/">',
        "<a href=M/x>",
    ],
    *[
        '<a data-href="M/" href="#">',
        '<a href="#" href="M/">',
        '<a href href="M/">',
        '<a name="M/">',
    ],
    *[
        """<a title=' href="M/"'>""",
        """<p title='<a href="M/">'>""",
        '<area href="M/">',
        "<a>",
    ],
    *[
        '<link href="M/">',
        '<!-- <a href="M/"> -->',
        """<script>'<a href="M/">'</script>""",
    ],
    *[
        '<p title="<!--">',
        "-->",
        'it\'s href="M/"',
        "</a>",
        "1 < 2",
        '<abbr href="M/">',
    ],
]


def test_index_months_matches_reference_on_random_pages(spark):
    rng = random.Random(4)

    def generate_fragment():
        return rng.choice(HTML_FRAGMENTS).replace("M", f"2025-{rng.randrange(20):02d}")

    pages = [
        (page_id, day(0), " ".join(generate_fragment() for _ in range(30)))
        for page_id in range(200)
    ]
    expected = [
        (page_id, month, count, recency_rank)
        for page_id, _, html in pages
        for recency_rank, (month, count) in enumerate(
            sorted(MonthLinkParser(html).counts.items())[::-1], 1
        )
    ]
    assert_same_rows(
        index_months(make_dataframe(spark, "index_pages", pages + pages[:9])), expected
    )


def test_index_months_handles_long_unterminated_markup(spark):
    link = '<a href="2025-07/">'
    suffixes = [
        "<a " + "x=y " * 100_000,
        "<!--" * 100_000 + link,
        "<a b='" + link * 50_000,
    ]
    pages = [
        (page_id, day(0), link + suffix) for page_id, suffix in enumerate(suffixes)
    ]
    months_df = index_months(make_dataframe(spark, "index_pages", pages))
    assert_same_rows(months_df, [(page_id, "2025-07", 1, 1) for page_id in range(3)])
