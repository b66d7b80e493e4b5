"""Event identifiers and field layouts for the lending protocol."""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

LAUNCH_DATE = dt.date(2024, 7, 1)
MAX_REGISTRY_WORDS = 100_000

EVENT_ID = ["transaction_hash", "event_index"]
EVENT_ORDER = ["block_time", *EVENT_ID]
MARKET_KEY = ["pool_address", "collateral_token", "debt_token"]
POSITION_KEY = ["user", *MARKET_KEY]


@dataclass(frozen=True)
class EventLayout:
    """The 1-based positions of an event type's fields in `keys` and `data`."""

    keys: Mapping[str, int]
    words: Mapping[str, int]

    @property
    def sign_positions(self) -> list[int]:
        return [
            position
            for name, position in self.words.items()
            if name.endswith("_is_negative")
        ]


# The protocol's event layouts. The first key of every event is its selector.
SELECTOR_KEY = 1
POSITION_LAYOUT = EventLayout(
    keys={
        "pool_address": 2,
        "collateral_token": 3,
        "debt_token": 4,
        "user_if_liquidate": 5,
    },
    words={
        "amount_deposited": 1,
        "collateral_is_negative": 3,
        "collateral_shares_delta": 4,
        "amount_borrowed": 7,
        "debt_is_negative": 9,
        "nominal_debt_delta": 10,
    },
)
LIQUIDATION_LAYOUT = EventLayout(
    keys={**POSITION_LAYOUT.keys, "liquidator": 6},
    words={**POSITION_LAYOUT.words, "bad_debt": 13, "bad_debt_is_negative": 14},
)
ACCUMULATOR_LAYOUT = EventLayout(
    keys={"pool_address": 2, "asset": 3}, words={"accumulator_units": 15}
)
ACCUMULATOR_SCALE = 10**18


@dataclass(frozen=True)
class ProtocolSpec:
    """The protocol's emitting contracts, the selectors of each event type, and the ledger start date."""

    emitter: tuple[bytes, ...]
    position: tuple[bytes, ...]
    liquidation: tuple[bytes, ...]
    accumulator: tuple[bytes, ...]
    lever_up: tuple[bytes, ...]
    lever_down: tuple[bytes, ...]
    start_date: dt.date = LAUNCH_DATE

    @property
    def lending(self) -> tuple[bytes, ...]:
        """The selectors of events that change a position."""
        return self.position + self.liquidation

    @classmethod
    def from_registry(
        cls, registry: DataFrame, start_date: dt.date = LAUNCH_DATE
    ) -> Self:
        """Load the constants from a (word, kind) table. Using them as literals enables Parquet predicate pushdown."""
        entries = registry.limit(MAX_REGISTRY_WORDS + 1).collect()
        if len(entries) > MAX_REGISTRY_WORDS:
            raise ValueError(
                f"a registry holds one protocol's constants, at most {MAX_REGISTRY_WORDS} words"
            )
        kinds = (
            "emitter",
            "position",
            "liquidation",
            "accumulator",
            "lever_up",
            "lever_down",
        )
        words_by_kind = {
            kind: tuple(bytes(entry.word) for entry in entries if entry.kind == kind)
            for kind in kinds
        }
        return cls(**words_by_kind, start_date=start_date)
