"""People who hold several customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.components import connected_groups, star_links


def account_holders(accounts: DataFrame, shared: tuple[str, ...] = ("tax_id", "phone")) -> DataFrame:
    """``person_id`` (the smallest ``customer_id``) and ``account_count`` of the person behind each account.

    Accounts are linked when one of the ``shared`` columns holds the same
    digits in both; other characters are ignored, and a value that is null or
    without a digit links nothing.  A person holds all accounts that any chain
    of links connects.  Repeated rows change nothing; rows without a
    ``customer_id`` are left out.
    """
    ids = accounts.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    digits = [F.struct(F.lit(c).alias("kind"), F.regexp_replace(F.col(c), "[^0-9]", "").alias("digits")) for c in shared]
    values = (accounts.select("customer_id", F.explode(F.array(*digits)).alias("value"))
              .where(F.col("value.digits") != ""))
    groups = connected_groups(star_links(values, "value", "customer_id"))
    persons = (ids.join(groups.withColumnRenamed("id", "customer_id"), "customer_id", "left")
               .select("customer_id", F.coalesce("root", "customer_id").alias("person_id")))
    sizes = persons.groupBy("person_id").agg(F.count("*").alias("account_count"))
    return persons.join(sizes, "person_id").select("customer_id", "person_id", "account_count")
