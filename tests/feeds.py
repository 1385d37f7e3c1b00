"""Builders for small test feeds. All teams, players and payloads are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from courtledger.schemas import FEED_SCHEMAS

OPENING_DAY = date(2023, 11, 1)
TEAM_NAMES = {1: "Ash Owls", 2: "Birch Foxes", 3: "Cedar Hares", 4: "Dune Crabs"}

_ids = count(1)


def at(hours: float) -> datetime:
    """Return the timestamp `hours` after midnight UTC on opening day."""
    return datetime(2023, 11, 1, tzinfo=UTC) + timedelta(hours=hours)


def season_date(days: int) -> date:
    """Return the date `days` after opening day."""
    return OPENING_DAY + timedelta(days=days)


def team_name_fields(full_name: str | None) -> dict:
    """Build the name fields of a nested team struct."""
    return {"full_name": full_name, "name": full_name and full_name.split(" ")[-1]}


def team_rows(names: Mapping[int, str] = TEAM_NAMES) -> list[dict]:
    return [
        {"id": team_id, "full_name": name, "league": "N"}
        for team_id, name in names.items()
    ]


def target_rows(*names: str) -> list[dict]:
    return [
        {"list_order": order, "team_name": name}
        for order, name in enumerate(names, start=1)
    ]


def game(game_id, home=1, visitor=2, score=(100, 90), **fields) -> dict:
    """Build a `games` row for a finished game."""
    return {
        "id": game_id,
        "game_date": OPENING_DAY,
        "season": 2023,
        "status": "Final",
        "home_team_id": home,
        "visitor_team_id": visitor,
        "home_team": team_name_fields(TEAM_NAMES.get(home)),
        "visitor_team": team_name_fields(TEAM_NAMES.get(visitor)),
        "home_team_score": score[0],
        "visitor_team_score": score[1],
        "fetched_at": at(0),
        **fields,
    }


def stat_line(
    game_id, team_id, name, pts=None, reb=None, ast=None, blk=None, **fields
) -> dict:
    """Build a `player_stats` row. The ID auto-increments unless one is given."""
    return {
        "id": next(_ids),
        "game_id": game_id,
        "team_id": team_id,
        "game": {"game_date": OPENING_DAY, "season": 2023},
        "team": team_name_fields(TEAM_NAMES.get(team_id)),
        "player": {"first_name": name},
        **{"pts": pts, "reb": reb, "ast": ast, "blk": blk},
        "fetched_at": at(0),
        **fields,
    }


def game_record(game_id, home=1, visitor=2, score=(100, 90), **fields) -> dict:
    """Build a game record as returned by the API."""
    return {
        "id": game_id,
        "game_date": OPENING_DAY.isoformat(),
        "season": 2023,
        "status": "Final",
        "home_team": {"id": home, **team_name_fields(TEAM_NAMES.get(home))},
        "visitor_team": {"id": visitor, **team_name_fields(TEAM_NAMES.get(visitor))},
        "home_team_score": score[0],
        "visitor_team_score": score[1],
        **fields,
    }


def stat_record(game_id, team_id, name, pts=None, **fields) -> dict:
    """Build a stat line record as returned by the API."""
    return {
        "id": next(_ids),
        "game": {"id": game_id},
        "team": {"id": team_id, **team_name_fields(TEAM_NAMES.get(team_id))},
        "player": {"first_name": name},
        "pts": pts,
        **fields,
    }


def _serialize_body(body: object) -> str | None:
    return body if body is None or isinstance(body, str) else json.dumps(body, indent=1)


def landing_file(path: str, body: object, hours: float = 0) -> dict:
    """Build a `landing_files` row, serializing `body` as JSON unless it is a string or None."""
    return {"file_path": path, "modified_at": at(hours), "body": _serialize_body(body)}


def request(request_id, endpoint="games", team_id=1, **fields) -> dict:
    id_fields = {"request_id": request_id, "endpoint": endpoint, "team_id": team_id}
    return {**id_fields, "started_at": at(0), **fields}


def envelope(records: object, next_cursor: object = None) -> dict:
    return {"data": records, "meta": {"next_cursor": next_cursor}}


def response(request_id, cursor, body, status=200, hours=0.0) -> dict:
    """Build an `api_responses` row whose ID orders it after all previously built responses."""
    return {
        "response_id": next(_ids),
        "request_id": request_id,
        "page_cursor": cursor,
        "http_status": status,
        "fetched_at": at(hours),
        "body": _serialize_body(body),
    }


def deliver(folder: Path | str, **tables: Iterable[dict]) -> str:
    """Append a Parquet file to each given feed table, and create any other missing tables empty."""
    for name, schema in FEED_SCHEMAS.items():
        table_dir = Path(folder, f"{name}.parquet")
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(
                list(tables.get(name, [])), to_arrow_schema(schema)
            )
            # Streams ignore hidden files, so write to one and rename it to prevent partial reads.
            pq.write_table(table, table_dir / ".arriving")
            (table_dir / ".arriving").rename(table_dir / f"part-{next(_ids)}.parquet")
    return str(folder)


def write_files(folder: Path, bodies: Mapping[str, object]) -> str:
    """Write each body to its relative path under a landing folder."""
    for path, body in bodies.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(_serialize_body(body), encoding="utf-8")
    return str(folder)


def list_data_files(folder: Path) -> set[Path]:
    """Recursively list the data files in `folder`. Spark gives every file it writes a unique name."""
    return set(folder.rglob("part-*"))
