"""Generate small synthetic test tables with frequent data quality issues.

The data includes null, duplicate and hot keys, orphan foreign keys, missing or deliberately
malformed values, and timestamps clustered around month ends and both DST transitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from random import Random

from tests.folders import Record

_NULL_VALUES = (None, "", "NA", "N/A", "NULL", "NaN")
_ACTIONS = (*["add", "update"] * 6, *["delete"] * 3, "ADD", " Update\t", "\xa0delete")
_INVALID_ACTIONS = ("upsert", "ad d", " ", "NA", None)
_CLEAN_FILES = ("delta_202502", "delta_202503", "fix_202503", "backfill_202505")
_DIRTY_FILES = ("delta_202504", "delta_202504_resend", "delta_202507", "delta_202509")

_AGENTS = (*["A0"] * 6, *(f"A{n}" for n in range(1, 12)), "a1", "A1 ", "Unknown")
_CENTERS = (*["C0"] * 4, *(f"C{n}" for n in range(1, 7)), " C1", "Unknown")
_CATEGORIES = (*["K0"] * 4, *(f"K{n}" for n in range(1, 8)), "Unknown")
_LABELS = (
    "North",
    "north",
    "North ",
    'The "Hub", Inc.',
    "a\\b\\",
    "two\nlines",
    "Åsa",
    "😀",
    "ｚ",
)

_HOTSPOT_TIMESTAMPS = (
    datetime(2024, 11, 3, 5, 30),
    datetime(2025, 1, 1, 4, 40),
    datetime(2025, 3, 1, 4, 40),
    datetime(2025, 3, 9, 6, 40),
    datetime(2025, 8, 1, 3, 40),
    datetime(2025, 9, 2, 15, 0),
)
_MALFORMED_TIMESTAMPS = (
    "2025-02-30T10:00:00Z",
    "2025-03-01",
    "2025-03-01T24:00:00Z",
    "soon",
    " ",
)


def generate_messy_tables(seed: int = 7) -> dict[str, list[Record]]:
    """Return the four snapshots, their change logs and the contact log, keyed by table name."""
    random = Random(seed)
    tables = {}
    for name, make_row, snapshot_size, log_size in (
        ("interactions", _random_interaction, 400, 1200),
        ("agents", _random_agent, 12, 50),
        ("contact_centers", _random_center, 7, 16),
        ("service_categories", _random_category, 8, 18),
    ):
        tables[name] = _with_duplicates(
            random, [make_row(random) for _ in range(snapshot_size)]
        )
        tables[f"{name}_delta"] = _generate_change_log(
            random, name, make_row, tables[name], log_size
        )
    tables["contact_log"] = [
        _random_contact(random, contact_id) for contact_id in range(1500)
    ]
    return tables


def _generate_change_log(
    random: Random,
    name: str,
    make_row: Callable[[Random], Record],
    snapshot: list,
    size: int,
) -> list[Record]:
    changes = []
    for _ in range(size):
        is_resent = random.random() < 0.15
        row = random.choice(snapshot + changes) if is_resent else make_row(random)
        stem = random.choice(_CLEAN_FILES + _DIRTY_FILES)
        is_invalid = stem in _DIRTY_FILES and random.random() < 0.1
        action = random.choice(_INVALID_ACTIONS if is_invalid else _ACTIONS)
        changes.append({**row, "action": action, "file_name": f"{name}_{stem}.csv"})
    changes.append(
        {**make_row(random), "action": "void", "file_name": f"{name}_delta_202508.csv"}
    )
    return _with_duplicates(random, changes)


def _with_duplicates(random: Random, rows: list[Record]) -> list[Record]:
    return rows + random.choices(rows, k=len(rows) // 6)


def _random_cell(
    random: Random, values: Sequence[str], null_rate: float = 0.08
) -> str | None:
    return random.choice(_NULL_VALUES if random.random() < null_rate else values)


def _random_timestamp(random: Random, instant: datetime) -> str | None:
    variants = (
        *[f"{instant:%Y-%m-%dT%H:%M:%S}Z"] * 12,
        f"{instant:%Y-%m-%d %H:%M:%S}",
        f" {instant:%Y-%m-%dT%H:%M:%S}Z ",
        f"{instant - timedelta(hours=5):%Y-%m-%dT%H:%M:%S}-05:00",
        f"{instant + timedelta(minutes=330):%Y-%m-%d %H:%M:%S}+05:30",
        random.choice(_MALFORMED_TIMESTAMPS),
    )
    return _random_cell(random, variants)


def _random_interaction(random: Random) -> Record:
    if random.random() < 0.6:
        started_at = random.choice(_HOTSPOT_TIMESTAMPS) + timedelta(
            seconds=30 * random.randrange(120)
        )
    else:
        started_at = datetime(2024, 10, 1) + timedelta(hours=random.randrange(8700))
    resolved_at = started_at + timedelta(
        minutes=random.choice((-2, 0, 1, 3, 5, 8, 13, 40))
    )
    ended_at = resolved_at + timedelta(minutes=random.choice((-1, 0, 0, 0, 2, 5, 3000)))
    minutes = (ended_at - started_at) // timedelta(minutes=1)
    durations = (
        *[f"{minutes}", f"{minutes}.0"] * 3,
        "0",
        "-0",
        " 6.25 ",
        "+7",
        "7 min",
        "1e3",
    )
    return {
        "interaction_id": _random_cell(
            random, ("I-HOT", *[f"I{random.randrange(700)}"] * 2), 0.04
        ),
        "timestamp": _random_timestamp(
            random, started_at + timedelta(days=random.randrange(3))
        ),
        "channel": _random_cell(
            random, ("phone", "phone", "phone", "PHONE", "phone ", "web", "Email")
        ),
        "category_id": _random_cell(random, (*_CATEGORIES, "K-NOWHERE")),
        "agent_id": _random_cell(random, (*_AGENTS, "A-NOWHERE")),
        "contact_center_id": _random_cell(random, (*_CENTERS, "C-NOWHERE")),
        "interaction_start": _random_timestamp(random, started_at),
        "agent_resolution_timestamp": _random_timestamp(random, resolved_at),
        "interaction_end": _random_timestamp(random, ended_at),
        "call_duration_minutes": _random_cell(random, durations),
        "satisfaction_rating": _random_cell(
            random, ("1", "2.5", "4", "4.0", "5", "0", "9", "good"), 0.5
        ),
    }


def _random_agent(random: Random) -> Record:
    return {
        "agent_id": _random_cell(random, _AGENTS),
        "full_name": _random_cell(random, _LABELS),
        "contact_center_id": _random_cell(random, _CENTERS, 0.3),
        "hire_date": _random_cell(
            random, ("2021-05-04", "2024-09-30", " 2025-02-28", "2025-02-29")
        ),
        "category_id": _random_cell(random, _CATEGORIES),
    }


def _random_center(random: Random) -> Record:
    return {
        "contact_center_id": _random_cell(random, _CENTERS, 0.15),
        "contact_center_name": _random_cell(random, _LABELS, 0.15),
        "location": _random_cell(random, _LABELS),
    }


def _random_category(random: Random) -> Record:
    return {
        "category_id": _random_cell(random, _CATEGORIES, 0.15),
        "category_name": _random_cell(random, _LABELS),
        "department": _random_cell(random, _LABELS, 0.15),
    }


def _random_contact(random: Random, contact_id: int) -> Record:
    queued_at = random.choice(_HOTSPOT_TIMESTAMPS) + timedelta(
        seconds=30 * random.randrange(120)
    )
    left_queue_at = queued_at + timedelta(
        seconds=random.choice((-5, 0, 1, 19, 20, 21, 60, 9000))
    )
    return {
        "contact_id": contact_id,
        "interaction_id": _random_cell(
            random, ("I-HOT", *[f"I{random.randrange(700)}"] * 9)
        ),
        "customer_id": random.choice((None, 0, *random.sample(range(1, 200), 3))),
        "contact_center_id": _random_cell(random, _CENTERS),
        "queued_at": _random_timestamp(random, queued_at),
        "left_queue_at": _random_timestamp(random, left_queue_at),
        "outcome": _random_cell(
            random, ("answered", "Answered", "abandoned", "abandoned ", "busy")
        ),
    }
