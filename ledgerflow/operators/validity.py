"""Token validity from the ``contracts`` dimension.

A token is valid when its address has contract code: a ``contracts`` row whose bytecode is
not ``0x``. Unknown addresses are not valid. This replaces a per-row remote lookup with a
join that Catalyst can plan as a broadcast when the dimension is small (its size is
checked against ``spark.sql.autoBroadcastJoinThreshold`` from statistics and again at
run time by adaptive execution) and as a sort-merge join otherwise. For that case the
valid tokens are repeated for a few salts, which spread the transfers of one busy token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Tasks over which the transfers of one token are spread.
SALTS = 16


def valid_tokens(contracts: DataFrame) -> DataFrame:
    """Distinct lower-case ``token_address`` values that have contract code."""
    return (
        contracts.where(F.col("bytecode") != "0x")
        .select(F.lower("address").alias("token_address"))
        .dropDuplicates(["token_address"])
    )


def _salted(transfers: DataFrame, contracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    salt = F.pmod(F.xxhash64(*transfers.columns), F.lit(SALTS)).cast("int")
    return transfers.withColumn("_salt", salt), valid_tokens(contracts).withColumn("_salt", salts)


def keep_valid(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Transfers of valid tokens (``token_address`` must already be lower-case)."""
    rows, valid = _salted(transfers, contracts)
    return rows.join(valid, ["token_address", "_salt"], "left_semi").select(transfers.columns)


def flag_valid(transfers: DataFrame, contracts: DataFrame, flag: str = "is_erc20_token") -> DataFrame:
    """Adds a never-NULL boolean ``flag``: true when the transfer's token is valid."""
    rows, valid = _salted(transfers, contracts)
    flagged = rows.join(valid.withColumn(flag, F.lit(True)), ["token_address", "_salt"], "left").drop("_salt")
    return flagged.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
