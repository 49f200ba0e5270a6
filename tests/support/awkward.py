"""Small input tables full of odd rows, in which one key holds about a third of each table.

All of it, the broken markup and the prompt lines included, is made up for the tests.
"""

import math
import random
from pathlib import Path

from factatlas.schemas import TABLE_SCHEMAS
from tests.support.build import infobox, make_request, make_revision, write_parquet

NAMES = [
    "Mira",
    "Miro",
    "Port Mira",
    "Mira Port",
    "N'Dara",
    "Bogotá",
    "St. Tar-on-Sea",
    "Οδός",
]
CURRENCIES = ["Zorvel", "Zorvel", "Northern crown", "Port crown", "", None]
LANGUAGES = ["Aric language", "Belish language", "Coran language", "", None]
NUMBERS = [
    None,
    0.0,
    -5.0,
    math.nan,
    math.inf,
    15.0,
    100.0,
    100.0,
    150.5,
    1e-7,
    2e15,
    0.1234565,
]

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "<!-- Infobox country -->",
    "{{infobox_country|capital=Low}} [[category:Countries]]",
    "{{Infobox country|capital=One|currency=[[Zorvel]]|area_km2=7.|GDP_PPP=$12 thousand}}",
    "{{Infobox country\n| capital = Open {{ Infobox flag | a = [[x|y]] | b }}\n| area_km2 = 0",
    "&amp;lt; &#65;&#x1F600;&#X41; &#0; &#xD800; &#1114112; &#00000000066; &bogus; &Amp; & ; &#;",
    "a&nbsp;b &lt;b&gt;c&lt;/b&gt; <ref name=x/>d<ref>e\nf</ref> <broken\ntag> <!-- open &apos;",
    "[[ mira_port#History|x]] [[File:a.png|[[Land 1]]]] [[]] [[#top]] [[ébène]] [[Land 1]]",
    "İstanbul ΟΔΟΣ é 𝔘𝔫𝔦 a_b it's 3.14. ..x.. the the the port mira port mira port",
    infobox(population_estimate="", population_census="2,250", languages="none"),
    infobox(population_estimate="about 5", GDP_PPP="$33.68&nbsp;billion")
    + "| GDP_PPP = 1\n",
    infobox(capital="[[Washington, D.C.]]", population_estimate="0", Capital="No"),
    infobox(capital="A\r", currency="{{plain list|[[Euro]]|''Peso''}}")
    + infobox(capital="A"),
    infobox(
        religion="{{ubl\n|62.5 % [[Aric faith|Aric]]\n|3% none\n|1%[[ X]]}}",
        languages="x",
    )
    + "Official languages: the Latin language, McAric languages, The language.",
    infobox(capital="[[Hop 0]]", population_census="40") + "[[Category:Level 7]]",
    infobox(capital="[[Loop A]]") + "{{Inner wrapper}}",
    "{{outer_wrapper|x}} [[Category:Cycle A]]",
]

QUERIES = [
    *[
        "zorvel crown",
        " ZORVEL,  zorvel ",
        "mira",
        "mirra mria",
        "...",
        "n'dara",
        "tar-on-sea",
    ],
    *[
        "language aric belish coran crown zorvel port",
        "100",
        "150.5",
        "nowhere",
        "ΟΔΌΣ",
        "and",
    ],
    *[
        "capital:mira",
        "capital:(port port)",
        "country_name:land",
        "Capital:mira",
        "name:OR",
    ],
    *[
        "+port +mira",
        "+zorvel -zorvel",
        "-crown",
        "port -mira +language",
        "+port +nowhere",
    ],
    *[
        '"port mira"',
        '"language"',
        '""',
        '"language, aric"',
        '"mira mira"',
        '"port mira',
    ],
    *[
        "mir?",
        "m*a",
        "*ira",
        "bogot?",
        "p**t",
        "/mir[ao]/",
        "/mira|cro/",
        "/[/",
        "//",
        "/.*a/",
    ],
    *[
        "/m?ira/",
        "/(port|zorvel)/",
        "mira~",
        "mira~0",
        "bogota~1",
        "1~2",
        "mira~3",
        "Orv",
    ],
    *[
        "[100 TO 200]",
        "{mira TO port}",
        "capital:[Mira TO miro}",
        "[z TO a]",
        "[lang TO languagf]",
    ],
    *["gdp:[100 TO 150.5}", "area:{15 TO 100]", "population:[9 TO 1]", "area:[0 TO 0]"],
    *[
        "port^2 mira",
        "port^0",
        "mira^0.5 mira^3",
        "*:*",
        "*:* -language -zorvel",
        "*:* -nowhere",
    ],
    *["(port OR mira) AND NOT crown", '"mira port"~2', "a\tb", "mira\n"],
]
EDGE_CASE_LINES = [
    None,
    "",
    " ",
    "-exit",
    "-exit now",
    "-cap",
    "-cap  ",
    "-CAP mira",
    "mira",
    " mira",
]
FOLDS = ["train", "train", "train", "test"]
FLAGS = ["-cap", "-curr", "-lang", "-gdp", "-area", "-pop", "-all", "-country"]


def _generate_country_text(dice: random.Random) -> str:
    facts = infobox(
        common_name=dice.choice(NAMES),
        capital=f"[[{dice.choice(NAMES)}|seat]] (de facto)",
        population_estimate=dice.choice(
            ["{{increase}} 1,000<ref>2021</ref>", "1.5 million"]
        ),
        currency=f"[[{dice.choice(CURRENCIES)}]]",
        languages=dice.choice(LANGUAGES),
    )
    return (
        f"{facts}The [[Hub]] of the [[Land {dice.randrange(40)}]]. [[Category:Level 2]]"
    )


def _generate_pages(dice: random.Random) -> list[dict]:
    redirects = {
        **{f"Hop {n}": f"Hop {n + 1}" for n in range(9)},
        **{f"Alias {n}": "Hop 7" for n in range(12)},
        **{
            "Hop 9": "Mira",
            "Loop A": "Loop B",
            "Loop B": "Loop A",
            "Into loop": "Loop A",
        },
        **{"Self": "Self", "Broken": "Nowhere", "Via broken": "Broken", "Blank": ""},
    }
    titled = [
        *((f"Odd {n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *(
            (f"Land {n}" if n % 3 else "Hub", _generate_country_text(dice))
            for n in range(45)
        ),
        *((f"Category:Level {n + 1}", f"[[Category:Level {n}]]") for n in range(1, 8)),
        *((title, f"#REDIRECT [[{target}]]") for title, target in redirects.items()),
        ("Category:Level 1", "[[Category:Countries]]"),
        ("Category:Countries", "[[Category:Level 4]]"),
        ("Category:Cycle A", "[[Category:Cycle B]]"),
        ("Category:Cycle B", "[[Category:Cycle A]]"),
        (
            "Template:Inner wrapper",
            "{{Infobox country|capital={{{1}}}}} {{Outer wrapper}}",
        ),
        ("Template:Outer wrapper", "{{inner wrapper|{{{1}}}}}"),
        ("Mira", infobox("settlement", name="Mira", population_total="10")),
        (
            "Washington, D.C.",
            infobox("settlement", country="[[X]]", population_total="5"),
        ),
        ("Socialist History", infobox(capital="Mira")),
        ("1984", infobox()),
        ("", infobox(capital="Mira")),
        (None, infobox(capital="Mira")),
        ("No text", None),
    ]
    rows = [
        {
            "id": page_id,
            "title": title,
            "ns": 14 * (title or "").startswith("Category:"),
            "redirect": None if title == "Hub" else {"_title": redirects.get(title)},
            "revision": {"text": {"_value": text}},
        }
        for page_id, (title, text) in enumerate(titled, -3)
    ]
    rows += [
        {"id": 900, "title": "No revision", "ns": 0},
        {"id": 901, "ns": 0, "revision": {}},
    ]
    return rows + [rows[20]] * 50


def _generate_revisions(dice: random.Random) -> list[dict]:
    texts = [
        None,
        *EDGE_CASE_TEXTS[:6],
        *(_generate_country_text(dice) for _ in range(8)),
    ]
    rows = [
        make_revision(
            revision_id,
            page_id=dice.choice([18, *dice.choices(range(60), k=2)]),
            at=dice.randrange(25),
            title=dice.choice(
                ["Hub", "Hub", "Land 1", "Land 2", "New land", "List of lands"]
            ),
            text=dice.choice([texts[-1], dice.choice(texts)]),
            kind=dice.choice(["edit", "edit", "edit", "move", "delete", "restore"]),
        )
        for revision_id in dice.sample(range(1000), 150)
    ]
    return rows + rows[:10]


def _generate_records(dice: random.Random) -> list[dict]:
    rows = [
        {
            "page_id": page_id,
            "title": dice.choice(["Hub", f"Land {page_id}", f"LAND {page_id // 2}"]),
            "name": dice.choice([*NAMES, 'Quote " \\ \n end', "...", "", None]),
            "capital": dice.choice([*NAMES, "", None]),
            **{fact: dice.choice(NUMBERS) for fact in ("population", "area", "gdp")},
            "currency": dice.choice(CURRENCIES),
            "languages": dice.choice(
                [None, dice.choices(LANGUAGES, k=dice.randrange(5))]
            ),
        }
        for page_id in range(-5, 330)
    ]
    return [*rows, *rows[:8], *[rows[0]] * 40, {"page_id": 999, "title": ""}]


def _generate_requests(dice: random.Random) -> list[dict]:
    lines = [*(f"{dice.choice(FLAGS)} {query}" for query in QUERIES), *EDGE_CASE_LINES]
    rows = [
        make_request(
            request_id,
            line,
            at=15 * dice.randrange(120) + dice.choice([0, 0, 0.05]),
            delay=dice.choice([0, 0.01, -1, 24 * 60, 24 * 60 + 0.01]),
            session=dice.choice([1, 1, 2, 3, None]),
        )
        for request_id, line in enumerate([*lines, *["-cap zorvel"] * 40])
    ]
    return rows + rows[::9]


def _generate_judgments(dice: random.Random) -> list[tuple]:
    queries = [
        "zorvel",
        "zorvel",
        "zorvel",
        "Mira",
        "mira",
        "port crown",
        "nowhere",
        "...",
        "miro",
    ]
    rows = [
        (
            dice.choice(queries),
            dice.randrange(60),
            dice.choice([0, 1, 2, 3, None, 7]),
            "train",
        )
        for _ in range(300)
    ]
    held_out = [
        ("mira", 1, None, "test"),
        ("useless", 1, 0, "test"),
        ("ungraded", 1, -1, "test"),
    ]
    return rows + held_out


def write_edge_case_tables(folder: Path) -> Path:
    """Write every input table into a folder."""
    dice = random.Random(7)
    searches = [
        None,
        "",
        "?!",
        "the",
        "THE the",
        "port mira port",
        "hub of the",
        "zorvel nowhere",
    ]
    lines = [
        "(u'Tr\\xe9vul', [{'area': 1}, {}])",
        "('Empty', [])",
        "INFO done",
        "",
        None,
    ]
    tables = {
        "wiki_pages": _generate_pages(dice),
        "page_revisions": _generate_revisions(dice),
        "country_records": _generate_records(dice),
        "search_requests": _generate_requests(dice),
        "relevance_judgments": _generate_judgments(dice),
        "saved_searches": enumerate(
            [*searches, "capital mira", "capital mira", "οδος"]
        ),
        "page_labels": [
            (n % 70, dice.choice([0, 1, None, 2]), FOLDS[n % 4]) for n in range(90)
        ],
        "dump_fragments": [
            ("a.xml", 0, None),
            ("a.xml", 2, "<page>"),
            ("a.xml", 2, "<page>"),
        ],
        "record_lines": [(n, "part-0", n + 1, line) for n, line in enumerate(lines)],
        "documents": enumerate(
            [None, "", "ther thon", "ther thon", "DES, des", *EDGE_CASE_TEXTS]
        ),
    }
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables[name], schema)
    return folder
