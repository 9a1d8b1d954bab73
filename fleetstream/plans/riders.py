"""Jobs over the rider table: cleansing, validation, pseudonyms and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetstream.functions.hashing import hex_digest
from fleetstream.functions.text import all_digits, failed_rules, strip_all_space, zero_pad
from fleetstream.session import run_folder
from fleetstream.sources.tables import read_table


def _riders(spark, data_dir):
    return read_table(spark, data_dir, "riders")


def record_cleanse(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Rider codes and ID numbers without any white space; numeric codes zero-padded to ``width``."""
    r = _riders(spark, data_dir)
    code = strip_all_space("userCode")
    return r.select("userCode", code.alias("user_code"),
                    F.upper(strip_all_space("userCards")).alias("card"),
                    zero_pad(code, width).alias("code_padded"))


def rider_rules():
    """Validation rules of the rider table, in reporting order."""
    code = F.trim("userCode")
    card = F.trim("userCards")
    return [
        ("code_digits", (F.length(code) > 0) & all_digits(code)),
        ("card_length", F.length(card).isin(15, 18)),
        ("card_chars", card.rlike("^([0-9]+|[0-9]{17}X)$")),
        ("pass_present", F.col("userPass").isNotNull() & (F.length(F.trim("userPass")) > 0)),
    ]


def validate(df: DataFrame, rules) -> DataFrame:
    """Add ``failed`` (names of failed rules, in order) and ``accepted`` (no rule failed)."""
    return df.withColumn("failed", failed_rules(rules)).withColumn("accepted", F.size("failed") == 0)


def record_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders split into accepted and quarantined rows; returns each rider's verdict.

    Accepted rows and quarantined rows (with the names of their failed rules) are
    written as two Parquet tables of one run folder; the verdicts are read back
    from them.
    """
    checked = validate(_riders(spark, data_dir), rider_rules())
    base = run_folder(spark, "record_validate")
    checked.where("accepted").drop("failed", "accepted").write.parquet(f"{base}/accepted")
    checked.where("NOT accepted").drop("accepted").write.parquet(f"{base}/quarantine")
    acc = spark.read.parquet(f"{base}/accepted").select(
        "userCode", F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("failed"))
    rej = spark.read.parquet(f"{base}/quarantine").select("userCode", F.lit(False).alias("accepted"), "failed")
    return acc.unionByName(rej)


def rider_pseudonymize(spark: SparkSession, data_dir: str, upper: bool = False) -> DataFrame:
    """Riders with the ID card as an md5 digest and the password as a SHA-256 digest."""
    r = _riders(spark, data_dir)
    return r.select("userCode", hex_digest("userCards", "md5", upper).alias("card_md5"),
                    hex_digest("userPass", "sha256", upper).alias("pass_sha256"), "ctTime")


def birth_date(card) -> F.Column:
    """Birth date in an ID number: characters 7-14 (yyyyMMdd) of 18, or 7-12 (yyMMdd, 1900s) of 15."""
    c = F.trim(card)
    text = (F.when(F.length(c) == 18, F.substring(c, 7, 8))
            .when(F.length(c) == 15, F.concat(F.lit("19"), F.substring(c, 7, 6))))
    ok = text.rlike("^[0-9]{8}$")
    return F.to_date(F.try_to_timestamp(F.when(ok, text), F.lit("yyyyMMdd")))


def completed_years(birth, as_of: dt.date) -> F.Column:
    """Whole years from ``birth`` to ``as_of``, never below 0."""
    b = birth
    years = F.lit(as_of.year) - F.year(b)
    before_birthday = (F.lit(as_of.month) < F.month(b)) | (
        (F.lit(as_of.month) == F.month(b)) & (F.lit(as_of.day) < F.dayofmonth(b)))
    return F.greatest(years - F.when(before_birthday, 1).otherwise(0), F.lit(0)).cast("int")


def rider_age(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 3, 16)) -> DataFrame:
    """Riders with birth date and completed-years age at ``as_of``, from their ID numbers."""
    r = _riders(spark, data_dir).withColumn("birth", birth_date(F.col("userCards")))
    return r.select("userCode", "birth", F.when(F.col("birth").isNotNull(),
                                                completed_years(F.col("birth"), as_of)).alias("age"))
