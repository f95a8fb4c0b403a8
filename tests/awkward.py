"""Generate a small test database dense with edge cases. All data, including the malformed text, is synthetic.

Values are drawn from short lists to produce key collisions, tied prices, null comparisons and blocking cycles.
"""

from datetime import datetime, timedelta
from random import Random

from costloom.sources.schemas import KEYS, LONG, MONEY, SCHEMAS, TEXT, TIME
from tests.support import header, inner, line, make_request_sample

MATERIALS = ["M1", "M2", "M3", "m3", "M4", "M5", "M6", "Ｍ7", "𠮷8", ""]
ASSEMBLIES = ["A", "a", "A ", "B", "C", "D"]
NAMES = [
    *["銅線", "膠料", "加工", "加工-押出", "編織", "不良率", "不良率 B"] * 2,
    *[
        "不良品",
        "不良率/才",
        "外箱/才",
        "外箱/才 ",
        "加工才",
        "佣金",
        "包裝",
        "運費",
        "不鏽鋼",
    ],
    *[" 加工", "", "a\nb", None],
]
PRICES = [1, 2, 2, 0.5, 0.02, 0.000001, 3.333333, 12345.678901, -1.5, 0, None]
QUANTITIES = [1, 1, 1, 2, 0.5, 3, 0.000007, -1, 0, None]
TOTALS = [0, 1.5, 2, -0.5, None]
DATES = [
    *[
        "2026-06-03",
        "2026/6/3",
        "20260603",
        "2026/06/02 9:5:1",
        "2026-6-1",
        "2026-06-01 23:59",
        "2028/02/29",
    ],
    *[
        "2026/06/31",
        "2026-06/03",
        "115/06/03",
        " 2026-06-03",
        "2026-06-03\n",
        "2026-06-03T08",
        "２０２６/6/3",
    ],
    *["0000-00-00", "0000-01-01", "2026063", "待確認", "", None],
]
CUSTOMERS = ["4", "4", "4-A", "4-", "40", "４", "C1", "", None]
PRICE_TEXTS = [
    *[
        "1.500000",
        "1.5",
        " 1.5 ",
        "001.50000000",
        "2.",
        ".5",
        "-0",
        "-0.500000",
        "+2",
        "2e0",
        "1,500",
        "1.5\n",
    ],
    *["1.5000001", "2.000000", "9" * 50, "0" * 50 + "2", "２", "待議", "", None],
]
TIMES = [
    datetime(2026, 3, 8, 2, 30, 0, 999999),
    datetime(2026, 5, 31, 23, 59, 59),
    datetime(2026, 6, 30),
    datetime(2026, 6, 30, 23, 59, 59, 999999),
    datetime(2026, 7, 1, 0, 0, 0, 50000),
    None,
]
BATCHES = {
    "h1": "UPDATE pri SET pri_cost = 0;\r\nupdate\tDBO.Asp_2 SET asp_user = N'系統更新'   ",
    "h2": "𠮷;UpDaTe\n dbo.[pld] SET x = 1",
    "h3": "SELECT 1; UPDATEpri; UPDATE 表",
    "h4": None,
    "h5": "",
}
WAITS = [
    None,
    None,
    None,
    "LCK_M_X",
    "LCK_MXX",
    "WRITELOG",
    "PAGEIOLATCH_SH",
    "PAGEIOLATCHX",
    "writelog",
]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    pri = _generate_cost_lines(rng)
    database = {
        "pri": pri,
        "pri_baseline": _baseline(rng, pri),
        **_generate_price_tables(rng),
        **_generate_workload_tables(rng),
    }
    return {**database, **_generate_dependent_tables(rng, database["asp"])}


def generate_extreme_tables() -> dict[str, list[dict]]:
    """Generate the edge-case database with some non-key values randomly replaced by boundary values for their type."""
    boundary_values = {
        MONEY: ["999999999999.999999", "-999999999999.999999", "0.000001"],
        LONG: [2**63 - 1, -(2**63)],
        TIME: [datetime.min, datetime.max, datetime(1582, 10, 10)],
        TEXT: ["\0", "'\\", "x" * 50_000, "9" * 20_000, " " * 20_000],
    }
    sample_keys = (
        "server_id",
        "sample_ts",
        "session_id",
        "table_name",
        "stats_name",
        "override_id",
    )
    database, rng = tables(seed=2), Random(3)
    for name, rows in database.items():
        non_key_fields = [
            field
            for field in SCHEMAS[name]
            if field.name not in KEYS.get(name, sample_keys)
        ]
        for row in rows:
            row.update(
                {
                    field.name: rng.choice(boundary_values[field.dataType])
                    for field in non_key_fields
                    if rng.random() < 0.06
                }
            )
    database["requests"] += [
        make_request_sample(sample_ts=timestamp, blocking_session_id=1)
        for timestamp in boundary_values[TIME]
    ]
    return database


def _generate_cost_lines(rng: Random) -> list[dict]:
    def maybe_replace(default, alternatives):
        return default if rng.random() < 0.96 else rng.choice(alternatives)

    lines = []
    for index, material in enumerate([*MATERIALS, None]):
        for assembly in [*ASSEMBLIES, None]:
            mode = rng.choice(["Y1", "Y2"])
            unit = rng.choice(["M", "Feet"])
            total = rng.choice(TOTALS)
            customer = rng.choice(CUSTOMERS)
            date = rng.choice(DATES)
            names = rng.choices(NAMES, k=rng.choice([1, 3, 8, 14]))
            names += ["銅線", "加工", "編織", "不良率"] * (rng.random() < 0.6)
            names += MATERIALS[index + 1 : index + 3] * (rng.random() < 0.3)
            names += ["M1"] * (material == "M2")
            for name in names:
                lines.append(
                    line(
                        name,
                        rng.choice(PRICES),
                        rng.choice(QUANTITIES),
                        rng.choice(PRICES),
                        nbr=len(lines) - 5,
                        material=material,
                        assembly=assembly,
                        mode=maybe_replace(
                            mode, ["Y1", "Y2", "N", "y2", "Y1 ", "", None]
                        ),
                        total=maybe_replace(total, TOTALS),
                        um=maybe_replace(unit, ["M", "Feet", "feet", None]),
                        customer=maybe_replace(customer, CUSTOMERS),
                        date=maybe_replace(date, DATES),
                        length=maybe_replace(1, [2, None]),
                        firstname=maybe_replace("線材", ["其他", "", None]),
                        costflag=rng.choice(["Y", "N", None]),
                        newdate=rng.choice(TIMES),
                        confirmdate=rng.choice(TIMES),
                        verifydate=rng.choice(TIMES),
                    )
                )
    return lines


def _baseline(rng: Random, pri: list[dict]) -> list[dict]:
    baseline_rows = [dict(row) for row in pri if rng.random() < 0.97]
    for row in rng.sample(baseline_rows, len(baseline_rows) // 6):
        column = rng.choice(list(row)[1:])
        row[column] = rng.choice(pri)[column]
    return baseline_rows + [
        {**row, "pri_nbr": row["pri_nbr"] + 10_000} for row in rng.sample(pri, 12)
    ]


def _generate_price_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    keys = [
        (material, assembly) for material in MATERIALS[:7] for assembly in ASSEMBLIES
    ]
    single_assembly_keys = [(material, "B") for material in [*MATERIALS[7:], "銅線"]]
    overrides = [
        {
            "override_id": row_id,
            "asp_id": choice([*MATERIALS, None]),
            "asp_vendormaterialno": choice([*ASSEMBLIES, None]),
            "new_price": choice(TOTALS),
            "entered_at": choice(TIMES[:3]),
        }
        for row_id in range(150)
    ]
    return {
        "asp": [
            header(choice(TOTALS), *key, asp_pricecal=choice(PRICE_TEXTS))
            for key in rng.sample(keys, 36) + single_assembly_keys
        ],
        "aspnum": [
            inner(choice(TOTALS), *key, aspnum_pricecal=choice(PRICE_TEXTS))
            for key in rng.sample(keys, 36)
        ],
        "odi": [
            {
                "odi_nbr": row_id,
                "odi_customerid": choice([*MATERIALS, "M1", "retired", None]),
                "odi_customer": choice(CUSTOMERS),
                "odi_price": choice([1, 1, 2, None]),
            }
            for row_id in range(40)
        ],
        "pri_aspupdate1": [
            {
                "pri_customerid": choice([*MATERIALS, "M1", None]),
                "pri_customer": choice(CUSTOMERS),
                "pri_assy": choice(["A", "B", None]),
                "pri_convcost": choice([1, 1, 2, None]),
                "pri_pricost": choice([1, 1, 3, None]),
            }
            for _ in range(45)
        ],
        "price_overrides": _shuffle_with_duplicates(rng, overrides),
    }


def _generate_workload_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    requests = []
    sessions = []
    buffers = []
    statistics = []
    for server in (1, 2):
        # The samples span midnight, several hour boundaries and a daylight saving time transition.
        timestamp = datetime(2026, 3, 7, 23, 50)
        for step in range(110):
            timestamp += timedelta(
                seconds=choice([60] * 12 + [120] * 4 + [0.000001, 120.000001, 1500])
            )
            sample = {"server_id": server, "sample_ts": timestamp}
            for session in range(7):
                key = {**sample, "session_id": session}
                if rng.random() < 0.9:
                    requests.append(
                        {**key, **_generate_request(rng, step, steady=session > 4)}
                    )
                if rng.random() < 0.9:
                    state = {
                        "status": choice(["sleeping", "running", None]),
                        "open_transaction_count": choice([0, 1, 2, None]),
                        "dbname": choice(["Price", "price", None]),
                        "login_name": choice("ab"),
                    }
                    sessions.append({**key, **state})
                if rng.random() < 0.7:
                    buffers.append(
                        {**key, "event_info": choice(["EXEC nightly", None])}
                    )
            for name in ("ix_a", "IX_B", "ix_c") * (rng.random() < 0.05):
                table = {
                    "dbname": choice(["Price", "Price", "price"]),
                    "table_name": choice(["pri", "pri", "asp"]),
                }
                statistics.append(
                    {
                        **sample,
                        **table,
                        "stats_name": name,
                        "modification_counter": choice([0, 5, None]),
                    }
                )
    return {
        "requests": _shuffle_with_duplicates(rng, requests),
        "sessions": _shuffle_with_duplicates(rng, sessions),
        "input_buffers": _shuffle_with_duplicates(rng, buffers),
        "table_stats": _shuffle_with_duplicates(rng, statistics),
        "sql_text": [
            {"sql_handle": handle, "batch_text": text}
            for handle, text in BATCHES.items()
        ],
    }


def _generate_request(rng: Random, step: int, steady: bool) -> dict:
    def maybe_replace(default, alternatives):
        return (
            default
            if rng.random() < (0.98 if steady else 0.6)
            else rng.choice(alternatives)
        )

    return {
        "dbname": maybe_replace("Price", ["price", None]),
        "status": rng.choice(["runnable", "running", None]),
        "command": maybe_replace("UPDATE", ["SELECT", None]),
        "wait_type": maybe_replace(None, WAITS),
        "blocking_session_id": rng.choice([0, 0, None, -2, 1, 2, 3, 4, 5, 9]),
        "wait_time": rng.choice([0, 1999, -1999, 2**60 + step, None]),
        "cpu_time": maybe_replace(step * 100, [0, None]),
        "total_elapsed_time": maybe_replace(step * 60_000, [5, 5, -1500, None]),
        "logical_reads": maybe_replace(step * 2**33, [7, None]),
        "sql_handle": maybe_replace("h1", [*BATCHES, "lost", None]),
        "statement_start_offset": rng.choice(
            [0, 1, 4, 5, 20, 42, 60, -1, -2, 2**40, None]
        ),
        "statement_end_offset": rng.choice([-1, -1, 0, 1, 3, 17, 52, -3, 2**40, None]),
    }


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Return the rows in random order, with 10% of them duplicated."""
    rows = rows + rng.sample(rows, len(rows) // 10)
    return rng.sample(rows, len(rows))


def _generate_dependent_tables(rng: Random, asp: list[dict]) -> dict[str, list[dict]]:
    propagated_rows = [
        {**row, "asp_purprice": rng.choice([row["asp_purprice"], *TOTALS])}
        for row in asp
    ]
    quote_lines = [
        {
            "pld_nbr": row_id,
            "pld_id": rng.choice([*MATERIALS, None]),
            "pld_vendormaterialno": rng.choice([*ASSEMBLIES, None]),
            "pld_price": rng.choice(TOTALS),
        }
        for row_id in range(120)
    ]
    return {
        "asp_propagated": [row for row in propagated_rows if rng.random() < 0.9],
        "pld": quote_lines,
    }
