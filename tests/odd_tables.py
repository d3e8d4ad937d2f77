"""Small input tables covering edge cases. All data, including the malformed CSV text, is synthetic."""

import random
from datetime import date, datetime, timedelta
from itertools import product

from tests.support import INF, NAN, arrow_table, csv_file, event, sale

SECONDS_PER_DAY = 86_400


def usage_events(rng: random.Random) -> list[dict]:
    """Generate events with installs around a DST transition and a skewed id holding over a third of the rows."""
    rows = []
    for user_idx in range(90):
        user_id = (
            None
            if user_idx == 0
            else "0000000000" if user_idx % 4 == 0 else f"user{user_idx}"
        )
        install_ts = datetime(2021, 3, 13, 2, 30) + timedelta(
            hours=rng.choice([0, 5, 24, 200])
        )
        subscription_delay = rng.choice(
            [None] * 6
            + [
                -60,
                SECONDS_PER_DAY + 59,
                SECONDS_PER_DAY + 60,
                3 * SECONDS_PER_DAY,
                11 * SECONDS_PER_DAY + 60,
                rng.randrange(30 * SECONDS_PER_DAY),
            ]
        )
        country = rng.choice(
            [
                "Aland",
                "Borea",
                "Cetus",
                "Dorado",
                "Eridu",
                "Alias",
                "Manual",
                "Void",
                "aland",
            ]
        )
        device = rng.choice(
            [
                "iPad Air",
                "IPHONE 8",
                "iphone on iPad",
                " iPod ",
                "Téléphone Ö",
                "",
                None,
            ]
        )
        session_ids = rng.choice([["1"], ["1", "2", None], ["a", "A", "a "], [None]])
        accepted_values = rng.choice([[0, 1], [0, 1, None], [1], [0, 1], [None]])
        for _ in range(rng.randint(1, 14)):
            boundary_seconds = rng.choice(
                [
                    -1,
                    -1e-6,
                    0,
                    SECONDS_PER_DAY + 59.999999,
                    SECONDS_PER_DAY + 60,
                    20 * SECONDS_PER_DAY,
                ]
            )
            seconds = rng.choice(
                [
                    boundary_seconds,
                    rng.uniform(0, 4),
                    rng.randrange(300),
                    rng.uniform(0, 600),
                    rng.random() * SECONDS_PER_DAY,
                ]
            )
            row = event(
                seconds if user_idx % 3 else seconds % 700,
                user_id,
                rng.choice(session_ids),
                install_date=install_ts,
                subscription_date=(
                    None
                    if subscription_delay is None
                    else install_ts + timedelta(seconds=subscription_delay)
                ),
                feature_name=rng.choice(
                    ["crop", "Crop", "décor", "décor", "", "x" * 5000]
                ),
                usage_duration=rng.choice(
                    [0.0, -1.0, 8.0, 400.0, NAN, INF, round(rng.uniform(0, 90), 1)]
                ),
                accepted=rng.choice(accepted_values),
                device=device,
                country=country,
                subscriber=(
                    int(subscription_delay is not None) if rng.random() > 0.02 else 0
                ),
            )
            row_with_nulls = {
                name: None if rng.random() < 0.02 else value
                for name, value in row.items()
            }
            rows += [row_with_nulls] * rng.choice([1, 1, 2])
    rows += [event(7, "0000000000", "1")] * 300
    rng.shuffle(rows)
    return rows


def make_learnable_events(
    rng: random.Random, prefix: str, num_users: int
) -> list[dict]:
    """Generate events where 20% of users subscribe, with longer first-day usage and a higher acceptance rate."""
    rows = []
    for user_idx in range(num_users):
        is_subscriber = int(user_idx % 5 == 0)
        country = rng.choice(["Aland", "Dorado"])
        session_id = rng.choice(["1"] * 9 + [None])
        for _ in range(rng.randint(2, 6 + 3 * is_subscriber)):
            duration = round(rng.expovariate(1 / (20 + 50 * is_subscriber)), 1)
            behaviour = {
                "usage_duration": duration,
                "accepted": int(rng.random() < 0.4 + 0.4 * is_subscriber),
            }
            row = event(
                rng.randrange(600),
                f"{prefix}{user_idx}",
                session_id,
                country=country,
                subscriber=is_subscriber,
            )
            rows.append({**row, **behaviour})
    return rows


def as_csv_lines(events: list[dict]) -> list[dict]:
    records = arrow_table("usage_events", events).to_pylist()
    return csv_file(
        "new.csv",
        *(
            ",".join("" if v is None else str(v) for v in row.values())
            for row in records
        ),
    )


def country_gdp() -> list[dict]:
    gdp_by_country = {
        "Aland": 1.0,
        "Borea": 2.0,
        "Cetus": 2.0,
        "Dorado": 4.0,
        "Eridu": 9.0,
        "Void": NAN,
        "Blank": None,
    }
    latest_rows = [
        {"entity": name, "gdp_year": 2020, "gdp_pc": value}
        for name, value in gdp_by_country.items()
    ]
    return [*latest_rows, {"entity": "Former", "gdp_year": 2019, "gdp_pc": 99.0}]


def country_overrides() -> list[dict]:
    return [
        {"country": "Manual", "manual_tier": 2},
        {"country": "Eridu", "manual_tier": 0, "alias_of": "Dorado"},
        {"country": "Alias", "alias_of": "Eridu"},
        {"country": "Borea", "alias_of": "Former"},
        {"country": "Nothing"},
    ]


def score_log(rng: random.Random) -> list[dict]:
    rows = []
    labels_by_split = {
        "train": [0, 0, 1],
        "val": [0, 0, 0, 1, None, 2],
        "no positives": [0],
        "no negatives": [1],
    }
    for split, labels in labels_by_split.items():
        for user_idx in range(150):
            label = rng.choice(labels)
            base_score = round(rng.random() ** 3 * (0.002 if label == 1 else 0.0007), 6)
            score = rng.choice(
                [base_score] * 6 + [0.0005] * 3 + [0.0, 1.0, None, NAN, -INF]
            )
            rows.append(
                {
                    "id_for_vendor": f"user{user_idx}",
                    "split": split,
                    "subscriber": label,
                    "score": score,
                }
            )
    return [
        *rows,
        *rows[:20],
        {"id_for_vendor": "user0", "split": "unusable", "subscriber": 1},
    ]


def sales(
    rng: random.Random, start_date: date, days: int, categories: int
) -> list[dict]:
    """Generate daily sales with an edge case per category.

    Category 1 spans the full range, 2 has no sales, 3 is constant, 4 has one day, 5 starts late and 6 ends early.
    """
    day_ranges = {
        1: (0, days),
        4: (days - 40, days - 39),
        5: (days - 3, days),
        6: (days - 90, days - 45),
    }
    rows = []
    for category in range(1, categories + 1):
        start, end = day_ranges.get(category, (days - 60, days))
        for store in [1, 2, 3, 4, 900][: 2 + category % 4]:
            for day_offset in range(max(start, 0), end):
                if day_offset % 53 == 9 or (category > 5 and rng.random() < 0.05):
                    continue
                promotion = rng.choice([0, 0, 1, 3, None])
                amount = round(
                    store % 7 * category
                    + 0.05 * day_offset
                    + day_offset % 7
                    + rng.gauss(0, 2),
                    2,
                )
                amount = rng.choice([amount] * 60 + [0.0, -2.0, None, NAN, INF])
                amount = {
                    2: rng.choice([0.0, None]),
                    3: 0.1,
                    7: amount if day_offset % 3 else 0.0,
                }.get(category, amount)
                key = {
                    "sale_date": start_date + timedelta(days=day_offset),
                    "store_id": store,
                    "sku_category": category,
                }
                rows += [{**key, "sales": amount, "onpromotion": promotion}] * (
                    1 + (rng.random() < 0.03)
                )
    net_zero_key = {
        "sale_date": start_date - timedelta(days=9),
        "store_id": 5,
        "sku_category": 1,
    }
    rows += [{**net_zero_key, "sales": amount} for amount in (0.1, 0.2, -0.3)]
    rng.shuffle(rows)
    return rows


def make_learnable_sales(rng: random.Random) -> list[dict]:
    """Generate 180 days of sales with trend, weekend, promotion and store effects.

    Includes missing data, duplicates and single-row series.
    """
    rows = []
    for day_offset, store, category in product(range(180), [1, 2, 3, 900], [1, 2, 3]):
        promotion = rng.choice([0, 0, 0, 2, None])
        amount = (
            30 * category
            + 0.1 * day_offset
            + 15 * (day_offset % 7 >= 4)
            + 3 * (promotion or 0)
            + 6 * (store % 7)
        )
        amount = rng.choice([round(rng.gauss(amount, 2), 2)] * 50 + [None, NAN])
        rows += [sale(day_offset, amount, store, category, promotion)] * rng.choice(
            [1] * 30 + [0, 2]
        )
    return [
        *rows,
        sale(10, 5.0, category=4),
        sale(170, 5.0, category=5),
        sale(20, 0.0, category=6),
    ]


def stores() -> list[dict]:
    rows = [
        (0, "Unused", "North", "Z", 1),
        (1, "Town", None, "D", 2),
        (2, "town", "South", "A", None),
        (3, None, "North", "D", 2),
        (4, "Town ", "South", None, 12),
        (5, "Town", "East", "B", 1),
    ]
    return [
        dict(zip(["store_id", "geo", "province", "store_type", "store_group"], row))
        for row in rows
    ]


def forecast_log(rng: random.Random) -> list[dict]:
    rows = [
        {
            "sku_category": category,
            "sale_date": date(2017, 6, 30) - timedelta(days=days_back),
            "forecast": rng.choice(
                [round(rng.uniform(-1, 40), 2)] * 8 + [0.0, None, NAN]
            ),
        }
        for category in (1, 2, 3, 4, 5, 7, 99)
        for days_back in range(70)
    ]
    return rows + rows[::7]


def usage_csv_lines() -> list[dict]:
    valid_line = '7,u,2021-03-14 02:30:00,2021-03-14 02:00:00,,s,"say ""hi"", ok",-1.5,1, iPad ,Aland,0'
    replacements = [
        ("7,", ","),
        ("7,", "+7,"),
        ("7,", '"007",'),
        ("7,", "99999999999999999999,"),
        (",u,", ',"",'),
        (",u,", ',u"v,'),
        (",u,", ',"u"v,'),
        ("03-14 02:30", "02-30 02:30"),
        ("02:30:00", "24:00:00"),
        ("02:30:00", "02:30"),
        (" 02:30", "T02:30"),
        ("-1.5", "NaN"),
        ("-1.5", "1e3"),
        ("-1.5", " 1"),
        ("-1.5", "9" * 400),
        (",1,", ",2,"),
        ("Aland,0", "Aland"),
        ("Aland,0", "Aland,0,"),
        ("Aland,0", '"Aland,0'),
        ("say", '""' * 20_000),
    ]
    return csv_file("a.csv", valid_line, "", " ", valid_line) + csv_file(
        "b.csv", *(valid_line.replace(*pair, 1) for pair in replacements)
    )


def sales_csv_lines() -> list[dict]:
    train_lines = [
        "2017-06-30,1,1,5,0",
        "2017-06-30,1,1,,",
        '2017-07-05,77,1,"-2.5",1',
        "2017-06-31,1,1,5,0",
    ]
    malformed_lines = [
        "2017-6-1,1,1,5,0",
        "2017-06-01,,1,5,0",
        "2017-06-01,1,1,5,3000000000",
        "2017-06-01,1,1,5",
        "",
    ]
    return [
        *csv_file("train_1.csv", *train_lines, *malformed_lines),
        *csv_file(
            "test_1.csv", "2017-07-22,1,1,", "2017-07-22,1,1,5,0", "2017-07-22,1,1,-1"
        ),
        *csv_file("notes.csv", "2017-06-30,1,1,5,0"),
    ]


def gdp_csv_lines() -> list[dict]:
    valid_lines = [
        '"Aland, Upper",XA,2020,1.5',
        "World,,2020,",
        "World,,2020,",
        "Borea,XB,2019,2",
    ]
    return csv_file(
        "gdp.csv",
        *valid_lines,
        ",XC,2020,1",
        'Cetus,XC,2020,"14,250.5"',
        "Cetus,XC,2020",
        "Cetus,XC,MMXX,1",
    )


def all_tables() -> dict[str, list[dict]]:
    rng = random.Random(5)
    return {
        "usage_events": usage_events(rng),
        "country_gdp": country_gdp(),
        "country_overrides": country_overrides(),
        "score_log": score_log(rng),
        "sales_history": sales(rng, date(2015, 12, 20), days=559, categories=8),
        "sales_horizon": sales(rng, date(2017, 7, 1), days=12, categories=9),
        "stores": stores(),
        "forecast_log": forecast_log(rng),
        "usage_csv_lines": usage_csv_lines(),
        "sales_csv_lines": sales_csv_lines(),
        "gdp_csv_lines": gdp_csv_lines(),
    }


def learnable_tables() -> dict[str, list[dict]]:
    """Return tables that mix edge cases with enough signal to train the models."""
    rng = random.Random(6)
    return {
        "usage_events": usage_events(rng) + make_learnable_events(rng, "known", 600),
        "usage_csv_lines": usage_csv_lines()
        + as_csv_lines(make_learnable_events(rng, "new", 150)),
        "country_gdp": country_gdp(),
        "country_overrides": country_overrides(),
        "sales_history": make_learnable_sales(rng),
        "stores": stores(),
    }
