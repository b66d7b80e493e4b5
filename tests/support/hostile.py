"""A small synthetic dataset that exercises the edge cases allowed by the input schemas.

Low-cardinality keys and timestamps make ties and collisions common. Amounts include 64-bit and 38-digit boundary
values, event dates may differ from their transaction dates, and the CSV text is deliberately malformed.
"""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

from tests.support import tables
from tests.support.tables import make_address, make_timestamp, word

EDGE_AMOUNTS = [
    2**63,
    2**64 - 1,
    2**64,
    10**24 - 1,
    10**24,
    10**30 + 7,
    6 * 10**37,
    10**38 - 1,
]
HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)
TICK = dt.timedelta(microseconds=1)


class _RandomDataGenerator(random.Random):
    def or_null(self, value, null_probability: float = 0.05):
        return None if self.random() < null_probability else value

    def skewed(self, values: list):
        """Return a random value, choosing the first with an extra 35% bias to simulate data skew."""
        return values[0] if self.random() < 0.35 else self.choice(values)

    def amount(self) -> int:
        return self.choice(
            EDGE_AMOUNTS
            if self.random() < 0.15
            else [0, 5, 10, 15, self.randrange(10**19)]
        )

    def moment(self, days: list[dt.datetime]) -> dt.datetime:
        return (
            self.choice(days)
            + self.choice([0, 0.5, 1, 1.25, 23.75]) * HOUR
            + self.choice([0, 0, 0, 1, -1]) * TICK
        )

    def published(self, event_time: dt.datetime) -> dt.datetime:
        return event_time + self.choice(
            [0 * DAY, 0 * DAY, HOUR, DAY, DAY + TICK, 40 * DAY, -2 * DAY]
        )

    def damaged(self, words: list[bytes]) -> list | None:
        random_value = self.random()
        index = self.randrange(len(words))
        if random_value < 0.08:
            return self.or_null(words[:index], 0.2)
        if random_value < 0.3:
            words[index] = self.choice(
                [
                    None,
                    b"",
                    words[index].lstrip(b"\0"),
                    b"\0" + words[index],
                    word(10**38),
                    word(2**256 - 1),
                ]
            )
        return words

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 5
        return self.sample(rows, len(rows))

    def nullable_rows(self, count: int, make_row) -> list:
        return self.with_copies(
            [tuple(self.or_null(value) for value in make_row()) for _ in range(count)]
        )


def _generate_lending_tables(
    rng: _RandomDataGenerator, tokens: list[bytes], days: list[dt.datetime]
) -> dict:
    users = [word(1000), word(2**255), *(word(1001 + i) for i in range(24))]
    pools = [word(100 + i) for i in range(5)]
    events, transactions = [], []
    for tx_index in range(260):
        tx_id = rng.getrandbits(256)
        block_time = rng.moment(days)
        if rng.random() < 0.93:
            tx_time = rng.moment(days) if rng.random() < 0.1 else block_time
            transactions.append(
                (
                    word(tx_id),
                    rng.or_null(rng.skewed(users)),
                    tx_time,
                    rng.published(tx_time),
                )
            )
        for event_index in range(30 if tx_index == 0 else rng.randint(1, 5)):
            selector = rng.choice(
                [tables.POSITION] * 6
                + [tables.LIQUIDATION] * 2
                + [tables.ACCUMULATOR] * 3
            )
            selector = rng.choice(
                [selector] * 20 + [tables.LEVER_UP, tables.LEVER_DOWN, word(1)]
            )
            keys = [
                selector,
                rng.skewed(pools),
                rng.skewed(tokens),
                rng.skewed(tokens[::-1]),
            ]
            keys += [rng.skewed(users), word(5000 + rng.randrange(3))]
            if selector == tables.ACCUMULATOR:
                payload = tables.make_accumulator_payload(
                    rng.choice([10**18 + rng.randrange(10**17), rng.amount()])
                )
                keys[2] = rng.choice(keys[2:4])
            else:
                signs = {
                    name: rng.choice([0, 0, 0, 1, 1, 1, 2])
                    for name in ("sign", "debt_sign", "bad_sign")
                }
                amounts = {
                    name: rng.amount()
                    for name in ("deposit", "shares", "borrow", "nominal", "bad_debt")
                }
                payload = tables.make_payload(**signs, **amounts)
            emitter = rng.choice(
                [tables.EMITTER] * 6 + [tables.SECOND_EMITTER] * 3 + [tables.STRANGER]
            )
            event_time = rng.moment(days) if rng.random() < 0.05 else block_time
            keys = rng.damaged(keys) if rng.random() < 0.4 else keys
            events.append(
                tables.make_event(
                    tx_id,
                    event_index,
                    event_time,
                    keys,
                    rng.damaged(payload),
                    emitter,
                    rng.published(event_time),
                )
            )
    pool_rows = [
        (pools[0], "Main", "alpha"),
        (pools[0], "Main", "alpha"),
        (pools[1], "Édge ", None),
        (pools[2], None, "Alpha"),
        (pools[2], "", "beta"),
        (pools[3], None, "gamma"),
        (None, "Nowhere", "delta"),
    ]
    return {
        "chain_events": rng.with_copies(events),
        "chain_transactions": transactions,
        "lending_pools": pool_rows,
    }


def _generate_base_chain_tables(
    rng: _RandomDataGenerator, tokens: list[bytes], days: list[dt.datetime]
) -> dict:
    contracts = [make_address(300 + i) for i in range(7)]
    wallets = [
        make_address(1),
        make_address(0),
        make_address(2**159),
        contracts[0],
        *(make_address(2 + i) for i in range(5)),
    ]
    block_numbers = [*range(40), 2**20, 2**33, 2**33 + 2, 2**60, -3]

    def make_block():
        block_time = rng.moment(days)
        gas_limit = rng.choice([0, 100, 200])
        block_number = rng.choice(block_numbers)
        block_hash = word(rng.randrange(60))
        return (
            block_number,
            block_time,
            block_hash,
            rng.randrange(100),
            gas_limit,
            rng.choice(wallets),
        )

    def make_call():
        tx_fields = word(rng.randrange(150)), rng.randrange(50), rng.moment(days)
        cost_fields = (
            Decimal(rng.amount()),
            rng.randrange(10**6),
            rng.choice([0, 10**9, 2**62]),
        )
        return *tx_fields, rng.skewed(wallets), rng.skewed(contracts), *cost_fields

    def make_transfer():
        event_fields = word(rng.randrange(170)), rng.randrange(2), rng.moment(days)
        amount = Decimal(rng.amount() * rng.choice([1] * 15 + [-1]))
        return (
            *event_fields,
            rng.skewed(tokens),
            rng.skewed(wallets),
            rng.skewed(wallets),
            amount,
        )

    protocol_names = ["Swap", "swap ", "Lend", "Lend", "Öption", None]
    return {
        "raw_blocks": rng.nullable_rows(80, make_block),
        "contract_calls": rng.nullable_rows(250, make_call),
        "token_transfers": rng.nullable_rows(700, make_transfer),
        "protocol_contracts": [
            *zip(contracts, protocol_names),
            (contracts[0], "Swap"),
            (contracts[0], "Lend"),
            (None, "Lost"),
        ],
    }


def _generate_upload_lines() -> list[tuple]:
    files = {
        "Address Tags.v2.csv": [
            "",
            "address,tag,note",
            "0x3e8,Fund,",
            ' 0X03E8 , fund ,"twice, ""kept"""',
            "0x3e9,TRÉSOR,a\\b",
            '"0x3ea","market, maker",',
            "0xffff,idle,",
            "0x3eb,,",
            "0x,bot,",
            "0x3ec,bot",
            '0x3ed,bot,"open',
            '0x3ee,bot,in"side',
            "address,tag,note",
        ],
        "Policy Rate.csv": [
            "DATE,RATE",
            "2024-08-01,2.5",
            "2024-08-01,-0.25",
            "2024-09-08,3",
            "2024-09-31,9",
            "2024-10-01,",
        ],
        "reward_grants.csv": [
            "grant_id,round,amount,paid_on,claimed",
            "1,2,4.5e+01,2024-09-29,true",
            "2,,0.5,,",
            "3,1",
        ],
        "watch_list.csv": [
            "address",
            f"0x{make_address(3).hex()}",
            f"0x{make_address(300).hex().upper()}",
            f" 0x{make_address(4).hex()}",
        ],
    }
    lines = [
        (file_name, line)
        for file_name, file_lines in files.items()
        for line in file_lines
    ]
    return [(3 * i, file_name, line) for i, (file_name, line) in enumerate(lines)][::-1]


def write_adversarial_inputs(folder: Path, seed: int = 0) -> str:
    rng = _RandomDataGenerator(seed)
    lending_tokens = [word(200), word(201), word(0), word(202)]
    base_tokens = [make_address(200), make_address(201), make_address(202)]
    lending_days = [
        make_timestamp(day)
        for day in (
            "06-30",
            "07-01",
            "07-02",
            "08-01",
            "09-08",
            "09-09",
            "09-15",
            "11-04",
        )
    ]
    base_days = [
        make_timestamp(day)
        for day in ("10-17", "10-24", "10-28", "10-29", "10-30", "10-31", "11-01")
    ]

    def make_price():
        token = rng.choice([word(200), word(201), word(202), *base_tokens[:2]])
        day = rng.choice(lending_days[2:-1] + base_days[:-1]).date()
        symbol = rng.skewed(["AAA", "aaa ", "ÄB"])
        return (
            token,
            day,
            symbol,
            rng.choice([0.0, 0.37, 2.9, 1800.5]),
            rng.skewed([18, 6, 0]),
        )

    return tables.write_inputs(
        folder,
        token_prices=rng.nullable_rows(60, make_price),
        upload_lines=_generate_upload_lines(),
        **_generate_lending_tables(rng, lending_tokens, lending_days),
        **_generate_base_chain_tables(rng, base_tokens, base_days),
    )
