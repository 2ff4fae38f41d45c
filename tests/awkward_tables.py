"""Small input tables covering edge cases. All content, including the corrupted text, is synthetic test data."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from itertools import product
from math import inf, nan

LARGE_ID = 2**60 + 1
SHOP_IDS = [-3, 0, 9, 10, 2**40]
ITEM_IDS = [*range(1, 25), -7, 2**33]

_WORDS = [
    "red",
    "Apple",
    "pie",
    "Дом",
    "дом",
    "12m²",
    "½½",
    "a",
    "café",
    "cafe",
    "x_1",
    "𝒜𝒜",
    "ｚｚ",
]
_SEPARATORS = [" ", " ", ", ", " - ", "\n", "\t", ' "', "\\", "\r\n"]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    shops = [(shop_id, f"Лавка {shop_id}") for shop_id in (*SHOP_IDS[1:], 11, 12, 13)]
    shops += [(14, None), (15, ""), (16, ' "Mall", old\nmall ')]
    categories = [
        (category_id, _generate_name(rng)) for category_id in (*range(12), LARGE_ID)
    ] + [(12, None)]
    catalog = _generate_catalog(rng)
    series_keys = [
        *product(SHOP_IDS, ITEM_IDS[3:]),
        (9, 1),
        (9, 1),
        (9, 99),
        (77, 1),
        (0, 50),
        (0, 51),
        (0, 52),
        (0, 53),
    ]
    return {
        "daily_sales": _generate_sales(rng),
        "forecast_keys": [
            (LARGE_ID - i, *series_key) for i, series_key in enumerate(series_keys)
        ],
        "item_catalog": catalog,
        "shops": shops,
        "item_categories": categories,
        "name_translations": [
            *(
                (name, f"mall {_generate_name(rng)}")
                for _, name in shops[:6]
                for _ in range(2)
            ),
            *(
                (name, rng.choice([None, "", _generate_name(rng)]))
                for _, name, _ in catalog[::3]
                if name is not None
            ),
            ("Лавка 13 ", "off by a space"),
            ("Лавка 13", ""),
        ],
        "run_ledger": _generate_ledger(rng),
        "run_importances": _generate_importances(rng),
        "inbox_files": _generate_inbox_files(rng),
        "documents": [
            *(row[:2] for row in catalog),
            (-1, "go " * 3000),
            (-2, "go go"),
            (-3, "GO go"),
        ],
    }


def _generate_name(rng: random.Random) -> str:
    return "".join(
        rng.choice(_WORDS) + rng.choice(_SEPARATORS) for _ in range(rng.randint(1, 6))
    )


def _generate_sales(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(900):
        day = date(2012, 11, 1) + timedelta(days=rng.randrange(1150))
        series_key = (
            (9, 1)
            if rng.random() < 1 / 3
            else (rng.choice([*SHOP_IDS, None]), rng.choice([*ITEM_IDS, None]))
        )
        date_str = rng.choice([f"{day:%d.%m.%Y}", f"{day.day}.{day.month}.{day.year}"])
        price = rng.choice(
            [None, nan, inf, -1.0, 0.0, 7.5, 19.0, 1e6, rng.randrange(1, 300) / 4]
        )
        units = rng.choice([None, nan, -inf, -1.0, 0.0, 0.5, 1.0, 1.0, 2.0, 30.0])
        rows.append(
            (
                date_str,
                *series_key,
                price,
                units,
                day + timedelta(days=rng.choice([-20, 0, 1, 1, 40, 400])),
            )
        )

    load_date = date(2015, 1, 1)
    late_load_date = date(2015, 10, 2)
    edge_case_dates = [
        None,
        "",
        "n/a",
        "31.02.2014",
        "29.02.2015",
        "29.02.2012",
        "29.02.1900",
        "0.1.2014",
        "1.13.2014",
    ]
    edge_case_dates += [
        " 1.1.2014",
        "1.1.2014\n",
        "1.1.14",
        "2014-01-01",
        "001.1.2014",
        "١.١.٢٠١٤",
        "1.1.0000",
    ]
    edge_case_dates += ["10.10.1582", "1.1.0999", "31.12.9999"]
    rows += [(date_str, 10, 2, 5.0, 1.0, load_date) for date_str in edge_case_dates]
    rows += [
        ("5.5.2011", 0, 50, 3.0, 9.0, late_load_date),
        ("5.11.2015", 0, 51, 3.0, 9.0, load_date),
        ("5.10.2015", 0, 52, 3.0, 9.0, load_date),
        ("5.6.2015", 0, 53, None, None, late_load_date),
    ]
    return rows + rows[:40]


def _generate_catalog(rng: random.Random) -> list[tuple]:
    tokens = [f"m{number}" for number in range(150)]
    names = (
        [_generate_name(rng) for _ in range(70)]
        + [None, "", "a b c"]
        + ["carrier bag, large"] * 40
    )
    names += [" ".join(tokens[start : start + 90]) for start in (0, 0, 10, 30, 60)]
    names += [
        " ".join(f"link{number}" for number in range(start, start + 6))
        for start in range(30)
    ]
    rng.shuffle(names)
    item_ids = [*ITEM_IDS[:4], *ITEM_IDS[6:], *range(100, 400)]
    category_ids = [0, 0, 1, 2, 10, 12, 500, LARGE_ID, None]
    return [
        (item_id, name, rng.choice(category_ids))
        for item_id, name in zip(item_ids, names)
    ]


def _generate_ledger(rng: random.Random) -> list[tuple]:
    base_params = "'trainstart': '201401', 'holdstart': '201506', 'holdoutmonths': 1, 'holdoutshift': 1"
    scores = "{(1, '201506'): 1.5, (1, '201507'): 9, (2, '201506'): 1e-1, (3, '2015'): 1, (4, '201509'): nan}"
    params = [
        None,
        "",
        "{}",
        f"{{{base_params}, 'folds': 2, 'laglist': [1, 2], 'Holdout Scores': {scores[:30]}",
        "{'Model': Chain(folds=7,\r\n  knob=\"a, b\\\\\"), "
        f"{base_params}, 'folds': 2, 'laglist': [3,1], 'Holdout Scores': {scores}}}",
        f"{{{base_params}, 'folds': 30, 'laglist': list(range(5, 5)), 'Lags': [9], 'Holdout Scores': {{}}}}",
        f"{{{base_params}, 'folds': 0, 'laglist': [0], 'rollingwindows': [3]}}",
        "{'trainstart': 201413, 'holdstart': '2015061', 'folds': 2.5, 'folds': 3, 'laglist': None, 'Lags': [1]}",
        "{'xfolds': 1, 'holdoutmonths': 12345, 'holdoutshift':7, 'Lags': []}",
        '{"trainstart": "201507", "holdstart": "201212", "folds": "4", "holdoutmonths": "14", "holdoutshift": "13", '
        '"laglist": "list(range(1, 4))", "rollingwindows": "[]", "Holdout Scores": "{(2, \'201506\'): 1.25}"}',
    ]
    exp_ids = [*range(1, 121), LARGE_ID, LARGE_ID + 2]
    rows = []
    for i, exp_id in enumerate(exp_ids):
        edge_case_parent_ids = [None, 1, 1, 1, exp_id, exp_id + 1, -5, LARGE_ID]
        parent_id = (
            exp_ids[i - 1]
            if i < 80 or exp_id > LARGE_ID
            else rng.choice(edge_case_parent_ids)
        )
        start = datetime(2016, 3, 27, 2, 30, 0, 900_000)
        end = rng.choice(
            [None, start + timedelta(seconds=4000.2), start - timedelta(seconds=1.5)]
        )
        description = rng.choice(
            [
                None,
                "",
                " padded ",
                'say "hi", \\',
                "two\r\nlines\rand\nmore",
                "#1 Naïve",
                '""',
            ]
        )
        score = rng.choice([None, nan, inf, 0.8, 1.25, 1.25, 1.3404])
        project = rng.choice(["Shelf", "shelf", ""])
        score_type = rng.choice(["Average RMSE"] * 3 + ["RMSE", None])
        benchmark = rng.choice([None, nan, 1.0])
        score_fields = (score_type, score, benchmark)
        rows.append(
            (
                exp_id,
                project,
                parent_id,
                description,
                start,
                end,
                *score_fields,
                rng.choice(params),
            )
        )
    return rows


def _generate_importances(rng: random.Random) -> list[tuple]:
    features = [f"lag {number}" for number in range(25)] + [
        "Year",
        "year",
        "",
        "𝒜",
        "ｚ",
    ]
    values = [None, nan, inf, 0.0, 0.0, -0.25, 0.5, 0.125]
    rows = [
        tuple(
            map(
                rng.choice,
                (
                    [1, 1, 1, 2, 3, 5, LARGE_ID, LARGE_ID + 2, -5],
                    [None, 1, 2],
                    features,
                    values,
                ),
            )
        )
        for _ in range(500)
    ]
    return rows + [(4, 1, "only missing", nan), (6, 1, "up", 0.5), (6, 1, "down", -0.5)]


def _format_csv(
    rows: list[list[object]],
    line_terminator: str = "\n",
    quoting: int = csv.QUOTE_MINIMAL,
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(rows)
    return buffer.getvalue()


def _generate_inbox_files(rng: random.Random) -> list[tuple]:
    integers = ["1", "2", "3", "+4", "-5", "007", str(LARGE_ID)] * 3 + [
        "",
        "NaN",
        " 1",
        "1.0",
        str(2**63),
        "١",
        "1\n",
    ]
    decimals = ["1", "-2.5", ".5", "3.", "1e3", "+1E-2", "", "NaN", "n/a"] * 2
    decimals += ["1,5", "inf", "1e999", "1d", "1 ", "."]
    dates = ["7.3.2014", "07.03.2014"] * 5 + ["", "31.4.2014", "2014-03-07"]
    header = ["date", "shop_id", "item_id", "item_price", "item_cnt_day"]

    def make_sales(count: int) -> list[list[str]]:
        return [
            [*map(rng.choice, (dates, integers, integers, decimals, decimals))]
            for _ in range(count)
        ]

    def make_items(count: int) -> list[list[str]]:
        return [
            [
                *map(
                    rng.choice,
                    ([_generate_name(rng), "", "a\n\nb"], integers, integers),
                )
            ]
            for _ in range(count)
        ]

    item_header = ["item_name", "item_id", "item_category_id"]
    importances = [
        [*map(rng.choice, (integers, ["a b", "NaN", "", 'x,"y"'], decimals))]
        for _ in range(60)
    ]
    return [
        (
            "sales/large.csv",
            _format_csv(
                [
                    header,
                    *make_sales(2500),
                    header,
                    ["short"],
                    [*make_sales(1)[0], "long"],
                    [""],
                ]
            ),
        ),
        (
            "sales/a b+c%20é.csv",
            "\N{BYTE ORDER MARK}"
            + _format_csv([header, *make_sales(30)], "\r\n", csv.QUOTE_ALL).rstrip(),
        ),
        (
            "sales/deep/reordered.csv",
            "\n\r\n"
            + _format_csv(
                [["", *row[::-1]] for row in (header, *make_sales(30))], "\r\n\r\n"
            ),
        ),
        (
            "sales/no_price.csv",
            _format_csv([row[:3] + row[4:] for row in (header, *make_sales(30))]),
        ),
        (
            "sales/other_case.csv",
            _format_csv([[name.upper() for name in header], *make_sales(3)]),
        ),
        ("sales/empty.csv", ""),
        ("sales/mark_only.csv", "\N{BYTE ORDER MARK}\n"),
        ("sales/header_only.csv", ",".join(header)),
        ("sales/upper.CSV", _format_csv([header, *make_sales(3)])),
        ("sales/note.txt", 'an "unclosed quote'),
        (
            "catalog/drop_10.csv",
            _format_csv([item_header, *make_items(150), ["new", "4000", "1"]], "\r\n"),
        ),
        (
            "catalog/drop_9.csv",
            _format_csv([item_header, *make_items(6), ["", "2", ""]], "\r\n"),
        ),
        ("catalog/drop_99.csv.bak", _format_csv([item_header, *make_items(6)], "\r\n")),
        (
            "runs/exp_1/importance.csv",
            _format_csv([["Holdout", "Feature", "Importance"], *importances]),
        ),
        (
            "runs/exp_0700/importance.csv",
            _format_csv([["Feature", "Importance"], *(row[1:] for row in importances)]),
        ),
        ("runs/exp_2/importance.csv", "Feature,Importance\n,0.5\n"),
        ("runs/exp_x/importance.csv", "Feature,Importance\nlag,0.5\n"),
        (f"runs/exp_{LARGE_ID}/importance.csv", "Feature,Importance\nlag,0.5\n"),
    ]
