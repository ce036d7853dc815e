"""Customer accounts that belong to one person.

Accounts are linked by an equal email, or by an equal birth date and names at
most two edits apart. Names are not compared in pairs: a name is cut into
three pieces, of which two edits leave at least one as it was, so only names
of the same birth date that share a piece near the same place are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import new_run_folder

MAX_EDITS = 2


def _stored(frame: DataFrame, label: str) -> DataFrame:
    folder = new_run_folder(frame.sparkSession, label)
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def _piece(i: int, length, text, shift: int = 0):
    """Piece ``i`` of a text of ``length`` characters, cut at the same places of
    ``text`` moved by ``shift``; NULL where that leaves the text."""
    pieces = MAX_EDITS + 1
    start, end = F.floor(length * i / pieces).cast("int"), F.floor(length * (i + 1) / pieces).cast("int")
    inside = (start + shift >= 0) & (end + shift <= F.char_length(text))
    return F.when((length > 0) & inside, F.struct(length.alias("length"), F.lit(i).alias("piece"), F.substring(text, start + shift + 1, end - start).alias("part")))


def similar_names(people: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ids with the same ``birth_date`` and a ``name`` at
    most two edits apart. ``people`` has each birth date and name once."""
    size = F.char_length("name")
    own = [_piece(i, size, F.col("name")) for i in range(MAX_EDITS + 1)]
    near = [
        _piece(i, size - shorter, F.col("name"), shift)
        for shorter in range(MAX_EDITS + 1) for i in range(MAX_EDITS + 1) for shift in range(-MAX_EDITS, MAX_EDITS + 1)
    ]
    cut = lambda pieces, suffix: people.select(
        F.col("id").alias(f"id_{suffix}"), "birth_date", F.col("name").alias(f"name_{suffix}"), F.explode(F.array_distinct(F.array_compact(F.array(*pieces)))).alias("_p"),
    ).select("*", "_p.*").drop("_p")
    pairs = cut(own, "a").join(cut(near, "b"), ["birth_date", "length", "piece", "part"]).where("id_a <> id_b") \
        .where(F.levenshtein("name_a", "name_b", MAX_EDITS) >= 0)
    return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def smallest_reachable(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Every ``id`` of ``nodes`` with ``root``, the smallest id that ``edges``
    (a, b) connect it with.

    Each pass takes the smallest root among the neighbours and then the root of
    that root, so the passes needed grow with the logarithm of the longest chain.
    """
    both = _stored(edges.union(edges.select("b", "a")).where("a <> b").distinct(), "account_links")
    roots = _stored(both.select(F.col("a").alias("id"), F.col("a").alias("root")).distinct(), "account_roots")
    while True:
        around = both.join(roots, F.col("b") == F.col("id")).groupBy("a").agg(F.min("root").alias("_near"))
        lower = roots.join(around.withColumnRenamed("a", "id"), "id").select("id", F.least("root", "_near").alias("_low"), "root")
        jump = roots.select(F.col("id").alias("_low"), F.col("root").alias("_next"))
        after = _stored(lower.join(jump, "_low").select("id", F.col("_next").alias("root"), (F.col("_next") < F.col("root")).alias("_moved")), "account_roots")
        roots = after.select("id", "root")
        if after.where("_moved").isEmpty():
            break
    return nodes.select("id").join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("root"))


def merge_accounts(accounts: DataFrame) -> DataFrame:
    """``cust_id``, ``person_id`` (the smallest id of the person's accounts) and
    how many ``accounts`` the person has.

    Case and surrounding spaces are ignored. Missing and empty values link
    nothing. Accounts with the same email, or the same name and birth date, are
    linked to the first of them only, so a value shared by very many accounts
    costs one link each.
    """
    plain = lambda c: F.nullif(F.lower(F.trim(c)), F.lit(""))
    rows = _stored(accounts.select(F.col("cust_id").alias("id"), plain(F.col("email")).alias("email"), plain(F.col("name")).alias("name"), "birth_date"), "accounts")
    named = rows.where("name is not null and birth_date is not null")
    people = _stored(named.groupBy("birth_date", "name").agg(F.min("id").alias("id")), "people")
    emails = rows.where("email is not null").groupBy("email").agg(F.min("id").alias("b"))
    links = rows.join(emails, "email").select(F.col("id").alias("a"), "b") \
        .union(named.select(F.col("id").alias("a"), "birth_date", "name").join(people.withColumnRenamed("id", "b"), ["birth_date", "name"]).select("a", "b")) \
        .union(similar_names(people))
    found = _stored(smallest_reachable(rows, links), "account_persons")
    sizes = found.groupBy("root").agg(F.count(F.lit(1)).alias("accounts"))
    return found.join(sizes, "root").select(F.col("id").alias("cust_id"), F.col("root").alias("person_id"), "accounts")
