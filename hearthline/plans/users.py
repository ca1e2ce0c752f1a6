"""Batch jobs on the user-profile responses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions.times import age_on, parse_leading_date
from hearthline.operators.users import (
    flatten_users,
    get_latest_profiles,
    get_skipped_responses,
)
from hearthline.plans.inputs import read_validated_responses
from hearthline.sources.folders import resolve_job_folder, save_table

AGE_BAND_YEARS = 10


def user_response_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the profile responses that the user feed skips, along with the rejection reason."""
    skipped = get_skipped_responses(
        read_validated_responses(spark, data_dir)
    ).distinct()
    return save_table(
        skipped,
        f"{resolve_job_folder(spark, 'user_response_rejects', out_dir)}/quarantine/responses",
    )


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's users by country, year of registration and age at registration."""
    columns = ["username", "country", "dob", "registered_date"]
    users = get_latest_profiles(
        flatten_users(read_validated_responses(spark, data_dir)), columns
    )
    birth_date = parse_leading_date(F.col("dob"))
    registered_date = parse_leading_date(F.col("registered_date"))
    age = age_on(registered_date, birth_date)
    cohorts = users.where(registered_date >= birth_date).groupBy(
        F.coalesce("country", F.lit("unknown")).alias("country"),
        F.year(registered_date).alias("registered_year"),
        (age - age % AGE_BAND_YEARS).alias("age_from"),
    )
    share = F.col("users") / F.sum("users").over(Window.partitionBy("country"))
    return cohorts.agg(F.count("*").alias("users")).withColumn("country_share", share)
