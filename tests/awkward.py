"""Small test tables covering edge cases. All data is synthetic, including the malformed records."""

import json
import random
from datetime import date, timedelta

from tests.helpers import utc

DAY = date(2024, 5, 14)

SETTINGS = [
    (
        "RS",
        "Kuvaj.",
        "Imam {articles}; još {extra}. 100% {other}",
        ["So", "Šećer", "Hleb"],
    ),
    ("GR", "Μαγείρεψε.", "{extra}: {articles} και ξανά {articles}", ["Αλάτι"]),
    ("RO", "Gătește.", "{articles}", []),
]

NAMES = [
    "MLEKO 1L",
    "HLEB",
    "hleb",
    "ČAJ",
    "ΓΑΛΑ",
    "MAN'S SOAP",
    'TV 32"',
    "5' 3\"",
    "A\\B",
    "",
    None,
    "None",
    " PAD ",
    "TAB\tLINE\nEND\r",
    "NO\xa0BREAK",
    "{extra} {articles} $1",
    "🍎",
    "Ａ",
    "ZERO\N{ZERO WIDTH SPACE}WIDTH",
    "A | B",
    "LONG " * 900,
]

_BOM = "\N{BYTE ORDER MARK}"
_COMMON_MATERIALS = [str(number) for number in range(100, 106)]
_OPCOS = ["RS", "RS", "RS", "GR", "GR", "RO", "XX"]
_CUSTOMERS = [
    None,
    "",
    "a",
    "A",
    "a ",
    "'a",
    'q"q',
    "x,y",
    "two\nlines",
    "ž",
    "😀",
    "ｚ",
] + [f"c{number}" for number in range(22)]
_FULL_HASHES = [
    "ab" * 32,
    "AB" * 32,
    f"'{'aB' * 32}",
    f"{'ab' * 32}\n",
    f"{'cd' * 32} ",
    "ab" * 16,
]
_DEPARTMENTS = [
    "S01",
    "S01",
    "S46",
    "GS01",
    "GS01",
    "GS17",
    "S07",
    "GS20",
    "s01",
    "S01 ",
    "",
    None,
]
_MALFORMED_MATERIALS = [
    None,
    "",
    "0",
    "01",
    "1 ",
    " 02.0 ",
    "3.0",
    "3.0.0",
    "3.0\n",
    "999",
    "1A",
]
_DAYS = [DAY + timedelta(days) for days in (0, 0, 0, -9, -2, -1, 2)]
_RECIPES = [
    None,
    "",
    "Jelo\n- Mleko: 1 l\n  * hleb \r\n- SO: malo\n- so\n-Bez\n- : 1\n\t- tab\n1. Kuvaj - polako",
    "- a1\n- b2\n- c3: x\n* čaj\n- šećer\r- 1",
    "Πιάτο\n- γαλα: 1\n- Αλάτι\n- αλατι",
    "Јело\n- млеко",
    "ab αβ",
    "12 ?",
]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    offers = _make_offers(rng)
    requests = _make_requests(rng)
    return {
        "personal_offers": offers,
        "articles": _make_master_rows(rng, NAMES)
        + [(key, f"SIR {key}", "RS") for key in _COMMON_MATERIALS],
        "article_hierarchy": _make_master_rows(rng, _DEPARTMENTS)
        + [(key, "S03", "RS") for key in _COMMON_MATERIALS],
        "opco_settings": SETTINGS,
        "offer_file_lines": _make_file_lines(),
        "recipe_requests": requests,
        "model_replies": _make_replies(rng, requests),
        "past_recipes": _make_past_recipes(rng),
        "batch_result_lines": _make_result_lines(rng),
    }


def _make_master_rows(rng: random.Random, values: list) -> list[tuple]:
    return [
        (number and number.zfill(rng.choice([0, 10, 18])), rng.choice(values), opco)
        for opco in sorted(set(_OPCOS))
        for number in [*map(str, range(24)), "1A", "", None]
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3]))
    ]


def _make_offers(rng: random.Random) -> list[tuple]:
    offers = [("7", "a", None, "1", "RS", DAY, utc("2024-05-14 02:00"))] + [
        ("8", f"regular{number}", None, material, "RS", DAY, utc("2024-05-14 02:00"))
        for number in range(25)
        for material in rng.sample(_COMMON_MATERIALS, rng.randint(3, 6))
    ]
    for _ in range(900):
        day = rng.choice(_DAYS)
        material = str(min(rng.randrange(1, 24), rng.randrange(1, 24)))
        minutes = rng.choice([0, 0, 30, 60, 60.001, 89, 200, 1439, 1440, 9000])
        offers.append(
            (
                rng.choice(["7", "007", "8", "", None]),
                rng.choice(_CUSTOMERS),
                rng.choice(_CUSTOMERS),
                material if rng.random() < 0.85 else rng.choice(_MALFORMED_MATERIALS),
                rng.choice(_OPCOS),
                day,
                utc(f"{day} 00:00") + timedelta(minutes=minutes),
            )
        )
    offers += rng.choices(offers, k=60)
    return offers + [("7", customer, *offers[0][2:]) for customer in _FULL_HASHES]


def _make_requests(rng: random.Random) -> list[tuple]:
    return [
        (
            run_id,
            c_id,
            rng.choice(_CUSTOMERS[:14]),
            rng.choice(_OPCOS),
            rng.choice(_DAYS),
            utc("2024-05-14 23:40") + timedelta(minutes=5 * rng.randrange(6)),
            rng.choice([None, 200, 300, 450, 9000]),
        )
        for run_id in (1, 2, 3, 2**40)
        for c_id in range(1, 21)
    ]


def _make_replies(rng: random.Random, requests: list[tuple]) -> list[tuple]:
    replies = []
    for reply_id in rng.sample(range(1000), 130):
        run_id, c_id, *_, sent_at, _ = rng.choice(requests[:60])
        replies.append(
            (
                reply_id,
                run_id if rng.random() < 0.95 else 99,
                c_id if rng.random() < 0.95 else 500,
                sent_at
                + timedelta(seconds=rng.choice([-1, 0, 5, 5, 900, 900.001, 200_000])),
                rng.choice(["ok", "ok", "ok", "ok", "OK", "rate_limited", "timeout"]),
                rng.choice(_RECIPES),
                rng.choice([None, 80, 130, 2**31 - 1]),
                rng.choice([None, 150]),
                rng.choice([None, 0, rng.randrange(9000)]),
            )
        )
    return replies + rng.choices(replies, k=20)


def _make_past_recipes(rng: random.Random) -> list[tuple]:
    timestamps = [
        utc(f"{day} {time}")
        for day in sorted(set(_DAYS))
        for time in ("00:00", "23:59:59")
    ]
    return [
        (customer, rng.choice(recipes), published_at, opco)
        for opco in ("RS", "GR", "XX")
        for customer in [*_CUSTOMERS[:9], "gone"]
        for recipes in [rng.sample(_RECIPES, 2)]
        for published_at in rng.sample(timestamps, rng.randrange(len(timestamps)))
    ]


def _make_file_lines() -> list[tuple]:
    def make_path(folder="d", opco="RS", day="2024-05-14", name=None):
        name = name or f"{opco}_{day.replace('-', '')}.csv"
        return f"{folder}/{opco}/PersonalOffers/{day}/offer_allocations_{name}"

    header = "promotion_header_id,loyalty_card_hash,material_number"
    reordered_header = '"MATERIAL_NUMBER",x,Loyalty_Card_Hash,promotion_header_id'
    greek_header = "promotion_header_id,customer_public_hash,material_number"
    body = [
        "7,a,1",
        "9,a,2",
        "9,a,2",
        "",
        ",,",
        '"","x,y","3"',
        "9,new",
        "9,c1,4,more",
        " 9, a,5 ",
    ]
    malformed_lines = ['9,"open,1', '9,a"b,1', '"a""b",c,1', '"a"b,c,1', ' "a",b,1']
    files = {
        make_path(): [header, *body, *malformed_lines],
        make_path("bom"): [_BOM + reordered_header, "6,,c2,9"],
        make_path(opco="GR", day="2024-02-29"): [greek_header, *body],
        make_path("header-only"): [header],
        make_path("wrong-customer", "GR"): [header, *body],
        make_path("twice"): [f"{header},MATERIAL_NUMBER", *body],
        make_path("semicolons"): [header.replace(",", ";"), "9;a;1"],
        make_path("spaces"): [header.replace(",", ", "), *body],
        make_path("malformed-header"): [f'{header},"x', *body, *malformed_lines],
        make_path("empty-header"): ["", *body],
        make_path("only-bom"): [_BOM, *body],
        make_path(day="2023-02-29"): [header, *body],
        make_path(day="0000-01-01"): [header, *body],
        make_path(opco="RO"): [header, *body],
        make_path(name="GR_20240514.csv"): [header],
        make_path(name="RS_20240515.csv"): [header, *malformed_lines],
        make_path(name="RS_20240514.csv\n"): [header, *body],
        make_path()[2:]: [header, *body],
    }
    return [
        (file_path, 5 + 2 * index, text)
        for file_path, lines in files.items()
        for index, text in reversed(list(enumerate(lines)))
    ]


def make_result_line(customer, content="Jelo", finish_reason="stop", status=200) -> str:
    choice = {"message": {"content": content}, "finish_reason": finish_reason}
    return json.dumps(
        {"customer_hash": customer, "status": status, "body": {"choices": [choice]}}
    )


def _make_result_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for line_no in range(260):
        line = make_result_line(
            rng.choice([*_CUSTOMERS, "stranger", 7]),
            rng.choice([*_RECIPES, 12]),
            rng.choice(["stop", "stop", "stop", "length", "content_filter", None]),
            rng.choice([200, 200, 200, 200, 429, "200", 200.0, None]),
        )
        malformed_lines = [
            line[:-1],
            line[1:],
            line + line,
            f"{line},1",
            f"{line}]",
            f"[{line}]",
            "",
            "{}",
        ]
        text = rng.choice(malformed_lines) if rng.random() < 0.2 else f" {line} "
        delivered_at = utc("2024-05-14 09:00") + timedelta(hours=rng.randrange(2))
        metadata = rng.randrange(3), line_no, rng.choice(_OPCOS), rng.choice(_DAYS[:4])
        lines.append((*metadata, delivered_at, text))
    return lines
