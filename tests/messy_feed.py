"""Generate a small random feed in which nearly every row is an edge case.

All names and deliberately corrupted bodies are synthetic test data.
"""

import json
from datetime import timedelta
from random import Random

from tests.feeds import at, season_date, landing_file, request, response, target_rows

TEAMS = {
    -5: "Minus Moles",
    0: "",
    1: 'Ash "Old" Owls, Inc.',
    2: "Birch Foxes",
    3: "Cèdre Hares\\",
    4: "Birch Foxes",
    5: "Dune Crabs " + "of the long shore " * 6,
    6: "Elm Toads",
    2**53 + 1: "Far Gulls",
}
UNLISTED_TEAM = 77

# The last two values sort differently by code point than by UTF-16 code unit.
NAME_PARTS = [
    None,
    None,
    "",
    " ",
    "Al",
    "al",
    'B"o,',
    "C\r\nd\n",
    "é\\",
    "～",
    "\U0001f3c0",
]
STAT_VALUES = [None, -3, 0, 0, 1, 1, 2, 10, 11, 25, 2**31]
SCORES = [None, -1, 0, 90, 91, 95, 95, 100, 101, 104, 250]
GAME_IDS = [-7, 0, *range(1, 110), 2**40, 2**53 + 1]
WRONG_TYPES = [None, "12", "n/a", 7, 1.5, True, [1], {"id": 3}, "2023-13-45", 10**20]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>502</html>",
    '[[{"id": 1}',
    '{"data": []} x',
    "[1]]",
]


class MessyFeedGenerator:
    """Generates random rows for all feed tables from a single seed."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice
        team_ids = [*TEAMS, UNLISTED_TEAM]
        self.fixtures = {
            game_id: (self.pick(team_ids), self.pick(team_ids)) for game_id in GAME_IDS
        }

    def tables(self) -> dict[str, list[dict]]:
        leagues = [None, "North", "North", "north"]
        return {
            "teams": [
                {"id": team_id, "full_name": name, "league": self.pick(leagues)}
                for team_id, name in TEAMS.items()
            ],
            "target_teams": target_rows(
                *[name for name in TEAMS.values() if name != "Elm Toads"],
                "elm toads",
                "Old Name",
            ),
            "games": self._with_copies(self._games()),
            "player_stats": self._with_copies(self._lines()),
            "landing_files": self._files(),
            "api_requests": self._requests(),
            "api_responses": self._responses(),
        }

    def _mostly(self, value: object, *alternatives: object) -> object:
        return (
            value if self.random.random() < 0.9 else self.pick(alternatives or [None])
        )

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows += self.random.choices(rows, k=len(rows) // 4)
        self.random.shuffle(rows)
        return rows

    def _fetch_times(self) -> list:
        new_year, mid_year = at(61 * 24), at(243 * 24)
        timestamps = [
            at(0),
            at(1.5),
            new_year - timedelta(microseconds=1),
            new_year,
            mid_year,
        ]
        return self.random.sample(timestamps, self.pick([1, 1, 2, 3]))

    def _team(self, team_id: int) -> dict | None:
        name = self._mostly(
            TEAMS.get(team_id, "Nomads"), None, "Old Name", "BIRCH FOXES"
        )
        return self._mostly(
            {"full_name": name, "name": self.pick([name, "Owls", None])}
        )

    def _schedule(self) -> dict:
        return {
            "game_date": self._mostly(season_date(self.pick([0, 0, 1, 2, 31, 33, 95]))),
            "season": self.pick([2022, 2023, 2023]),
        }

    def _player(self) -> dict | None:
        return self._mostly(
            {
                "first_name": self.pick(NAME_PARTS),
                "last_name": self.pick([None, None, "", "Al"]),
            }
        )

    def _metrics(self) -> dict:
        return {
            metric: self.pick(STAT_VALUES) for metric in ("pts", "reb", "ast", "blk")
        }

    def _games(self) -> list[dict]:
        return [
            {
                "id": game_id,
                **self._schedule(),
                "status": self._mostly("Final", None, "final", "Halftime"),
                "postseason": self._mostly(False, True, None),
                "home_team_id": self._mostly(home_id, None, visitor_id),
                "visitor_team_id": self._mostly(visitor_id),
                "home_team": self._team(home_id),
                "visitor_team": self._team(visitor_id),
                "home_team_score": self.pick(SCORES),
                "visitor_team_score": self.pick(SCORES),
                "fetched_at": fetched_at,
            }
            for game_id, (home_id, visitor_id) in self.fixtures.items()
            for fetched_at in self._fetch_times()
        ]

    def _lines(self) -> list[dict]:
        rows = []
        for stat_id in range(-3, 700):
            game_id = self._mostly(self.pick(GAME_IDS[:40] + GAME_IDS[-20:]), 999)
            team_id = self._mostly(
                self.pick(self.fixtures.get(game_id, (1, 2))), *TEAMS
            )
            player_id, player = (
                self._mostly(self.random.randrange(-1, 14)),
                self._player(),
            )
            rows += [
                {
                    **{
                        "id": stat_id,
                        "game_id": game_id,
                        "team_id": team_id,
                        "player_id": player_id,
                    },
                    "game": self._mostly(
                        self._schedule(), None, {"game_date": season_date(1)}
                    ),
                    "team": self._team(team_id),
                    "player": self._mostly(player, self._player()),
                    "time_played": self.pick([None, "31:05", "07:00", "", "n/a"]),
                    **self._mostly(self._metrics(), {}),
                    "fetched_at": fetched_at,
                }
                for fetched_at in self._fetch_times()
            ]
        return rows

    def _damaged(self, record: dict) -> dict:
        def maybe_corrupt(value: object) -> object:
            candidate = self._damaged(value) if isinstance(value, dict) else value
            return self.pick([candidate, self._mostly(candidate, *WRONG_TYPES)])

        return {
            key: maybe_corrupt(value)
            for key, value in record.items()
            if self.random.random() < 0.98
        }

    def _record(self, kind: str) -> object:
        game_id = self.pick(GAME_IDS[:12] + GAME_IDS[-2:])
        home, visitor = (
            {"id": team_id, **(self._team(team_id) or {})}
            for team_id in self.fixtures[game_id]
        )
        if kind == "games":
            record = {
                **{
                    "id": game_id,
                    "game_date": "2023-11-01",
                    "season": 2023,
                    "status": "Final",
                },
                **{"home_team": home, "home_team_score": self.pick(SCORES)},
                **{"visitor_team": visitor, "visitor_team_score": self.pick(SCORES)},
            }
        else:
            record = {
                **{
                    "id": self.random.randrange(60),
                    "game": {"id": game_id},
                    **self._metrics(),
                },
                **{"team": self.pick([home, visitor]), "player": self._player()},
            }
        extra_fields = self._mostly(
            {}, {"ID": 5}, {"game.id": 1}, {"venue": {"roof": {"open": False}}}
        )
        return self._mostly(
            self._damaged(record | extra_fields),
            None,
            4,
            json.dumps(record),
            "[1]",
            {"game": record},
            {},
        )

    def _page(self, kind: str) -> list:
        return [self._record(kind) for _ in range(self.random.randrange(8))]

    def _files(self) -> list[dict]:
        files = []
        for i in range(90):
            kind = self.pick(["games", "stats"])
            file_name = self._mostly(
                f"T{i}_{kind}.json",
                f"transformed_T{i}_{kind}.json",
                f"Transformed_T{i}_{kind}.json",
                f"T{i}_{kind}.json.bak",
                f"T{i}_{kind}.JSON",
                f"T{i}_settings.json",
            )
            pages = [self._page(kind) for _ in range(3)]
            body = self.pick(
                [
                    *[pages] * 5,
                    pages[0],
                    [pages[0], self._record(kind), [pages[1]]],
                    json.dumps(self._record(kind)),
                    self.pick([[], [[]], "null", '"text"']),
                    self.pick(MALFORMED_BODIES),
                ]
            )
            folder = self.pick(["", f"{kind}/", "transformed_old/", f"{kind}/é/retry/"])
            files.append(
                landing_file(folder + file_name, body, hours=self.random.randrange(3))
            )
        return files

    def _requests(self) -> list[dict]:
        return [
            request(
                request_id,
                self._mostly(self.pick(["games", "stats"]), "Games", "", "teams/all"),
                self.pick([1, 2, -5]),
                game_ids=self._mostly(
                    self.random.choices([None, *GAME_IDS[:6]], k=4), None, []
                ),
            )
            for request_id in range(60)
        ]

    def _responses(self) -> list[dict]:
        rows = []
        for _ in range(500):
            data = self._page("games") + self._page("stats")
            next_cursor = self.pick([None, 1, 2, "2", "x", "", 9])
            meta = self._mostly({"next_cursor": next_cursor}, {}, [], 3)
            body = self._mostly(
                {"data": self._mostly(data, None, {}, "[]"), "meta": meta},
                {"data": data},
                {"meta": meta},
                [data],
                "null",
                *MALFORMED_BODIES,
            )
            cursor = self.pick([None, None, "1", "2", "x", ""])
            status = self._mostly(200, None, 429, 500)
            hours = self.random.uniform(0, 5)
            rows.append(
                response(self.random.randrange(2, 64), cursor, body, status, hours)
            )
        return rows
