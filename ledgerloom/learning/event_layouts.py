"""Event layout inference: classify each key and payload field of an event type from its observed values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.words import WORD_BYTES, event_key, word_sql
from ledgerloom.ledger.protocol import SELECTOR_KEY

# Addresses and hashes are uniformly distributed below the chain's 252-bit limit, far above any real amount.
ADDRESS_RANGE = (2**152, 2**252)
MIN_ROLE_SHARE = 0.95
_FIELD_KEY = ["selector", "part", "position"]


def compute_field_statistics(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the value count and the share of each value category per selector, array (`part`) and 1-based position.

    `accounts` must hold distinct known addresses. Only address-sized values are shuffled for the lookup, and they
    are deduplicated first.
    """
    words = (
        log.withColumn("selector", event_key(SELECTOR_KEY))
        .selectExpr("selector", "stack(2, 'keys', keys, 'data', data) AS (part, items)")
        .selectExpr("selector", "part", "posexplode(items) AS (place, item)")
        .filter(
            f"selector IS NOT NULL AND length(item) <= {WORD_BYTES} AND (part = 'data' OR place > 0)"
        )
        .selectExpr(
            "selector",
            "part",
            "place + 1 AS position",
            f"lpad(item, {WORD_BYTES}, X'00') AS word",
        )
    )
    # An unlimited allowance sets all 128 bits of both its words, so it gives no evidence for either word's role.
    category_sql = f"""CASE WHEN word = {word_sql(0)} THEN 'zero' WHEN word = {word_sql(1)} THEN 'one'
                     WHEN word = {word_sql(2**128 - 1)} THEN 'unlimited'
                     WHEN word >= {word_sql(ADDRESS_RANGE[0])} AND word < {word_sql(ADDRESS_RANGE[1])} THEN 'address'
                     ELSE 'number' END"""
    share_conditions = {
        f"{name}_share": f"shape = '{name}'"
        for name in ("zero", "one", "number", "address")
    }
    share_conditions["known_account_share"] = "is_account"
    return (
        words.withColumn("shape", F.expr(category_sql))
        .groupBy(
            *_FIELD_KEY, "shape", F.expr("IF(shape = 'address', word, NULL) AS address")
        )
        .count()
        .join(accounts.withColumn("is_account", F.lit(True)), "address", "left")
        .groupBy(*_FIELD_KEY)
        .agg(
            F.sum("count").alias("observations"),
            *(
                F.expr(f"sum(IF({condition}, count, 0)) / sum(count) AS {name}")
                for name, condition in share_conditions.items()
            ),
        )
    )


def infer_layouts(log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the output of `compute_field_statistics` with an inferred `role` for each field.

    The role is address, amount, high_word, sign, flag or unused. A 256-bit amount is logged as a low word, a high
    word that is almost always zero, and an optional sign, so the preceding fields are used to distinguish high words
    from unused fields and signs from flags.
    """
    accounts = transactions.selectExpr("sender_address AS address").distinct()
    base_role_sql = f"""CASE WHEN address_share > number_share + one_share THEN 'address'
                     WHEN number_share + address_share > greatest(1 - {MIN_ROLE_SHARE}, one_share / 2) THEN 'amount'
                     WHEN one_share > number_share + address_share THEN 'flag'
                     ELSE 'unused' END"""
    field_window = Window.partitionBy("selector", "part").orderBy("position")
    role_sql = """CASE WHEN alone = 'unused' AND last = 'amount' THEN 'high_word'
                   WHEN alone = 'flag' AND (last = 'amount' OR last = 'unused' AND second_last = 'amount') THEN 'sign'
                   ELSE alone END AS role"""
    statistics = compute_field_statistics(log, accounts)
    return (
        statistics.withColumn("alone", F.expr(base_role_sql))
        .withColumns(
            {
                "last": F.lag("alone").over(field_window),
                "second_last": F.lag("alone", 2).over(field_window),
            }
        )
        .selectExpr(*_FIELD_KEY, role_sql, *statistics.columns[len(_FIELD_KEY) :])
    )
