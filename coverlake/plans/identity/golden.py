"""Entity resolution across all customer sources, producing one golden record per person.

1. Standardise the rows of the four sources and count each attribute value as a weighted vote.
2. Apply survivorship rules to the votes to build one profile per customer id.
3. Match profiles and treat each connected component as one person. Components with conflicting
   national ids are rematched using stricter rules.
4. Apply survivorship rules across all of a person's ids to build the golden record.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    from_json,
    initcap,
    inline,
    left,
    length,
    lit,
    lower,
    md5,
    nullif,
    regexp_replace,
    size,
    struct,
    substring_index,
    to_json,
    trim,
    unhex,
    when,
)

from coverlake import schemas
from coverlake.functions.dates import to_utc_date
from coverlake.functions.masking import hash_mask
from coverlake.functions.parsing import parse_date, parse_timestamp
from coverlake.functions.repairs import PLACEHOLDER_BIRTH_DATE
from coverlake.functions.text import single_spaced, normalize_id
from coverlake.operators.graphs import components, build_star_edges
from coverlake.operators.joins import lookup_join
from coverlake.operators.reshape import explode_records, union_all
from coverlake.operators.rules import all_true, not_null_rules
from coverlake.operators.similarity import find_similar_pairs
from coverlake.plans.book import Book
from coverlake.plans.identity.networks import (
    IDENTITY_NUMBER_LENGTHS,
    normalise_identity_number,
)
from coverlake.plans.medallion.bronze import to_bronze
from coverlake.session import run_concurrently
from coverlake.sources.locations import open_target
from coverlake.sources.scratch import materialize

GOLDEN_TABLE = "customer_golden_record"
CROSSWALK_TABLE = "customer_person_ids"

# Reliability weight of each source. The identity feed provides only the two identity numbers.
SOURCE_WEIGHTS = {
    schemas.IDENTITIES: 3,
    schemas.RAW_CUSTOMERS: 3,
    schemas.CUSTOMERS: 2,
    schemas.DATASET: 1,
}

# Names and streets may have data-entry notes appended. These values are kept intact but rank
# below any value without a note.
NOTE_SEPARATOR = " - "
MAX_PLAIN_STREET_LENGTH = 100

ADDRESS_COLUMNS = ("door_no", "street", "city", "state", "country")

# Stable attributes take the highest-weighted value; mutable attributes take the most recent.
STABLE_ATTRIBUTES = ("name", "dob", "aadhaar_number")
MUTABLE_ATTRIBUTES = ("dl_number", "address")


@dataclass(frozen=True)
class MatchRule:
    """Match two profiles whose ``equal`` columns are all non-null and identical.

    If ``similar_name`` is true, their names must also be similar.
    """

    equal: tuple[str, ...]
    similar_name: bool = True


# An identity number alone is not enough to match: families, agents and fraudsters share them.
NUMBER_RULES = (
    MatchRule(("aadhaar_number",)),
    MatchRule(("dl_number", "dob")),
    MatchRule(("short_name", "aadhaar_number", "dob"), similar_name=False),
    MatchRule(("aadhaar_number", "dl_number", "dob"), similar_name=False),
)
MATCH_RULES = (
    *NUMBER_RULES,
    MatchRule(("dob", "city", "street")),
    MatchRule(("dob", "city", "door_no")),
    MatchRule(("short_name", "dob", "city", "street", "door_no"), similar_name=False),
)

# Rules strong enough to override a national id conflict. The address rule requires the same given
# name because twins share a birth date and an address.
STRONG_RULES = (
    *NUMBER_RULES,
    MatchRule(("given_name", "dob", "city", "street", "door_no")),
)


def standardise_profiles(staged: DataFrame) -> DataFrame:
    """Standardise profile formatting and replace invalid values and placeholders with null."""

    def normalise_text(column: Column) -> Column:
        return initcap(single_spaced(column))

    birth_date = to_utc_date(parse_timestamp(trim("dob"))).cast("string")
    transaction_date = parse_date(trim("src_transaction_date"))
    door_no = regexp_replace(normalize_id(col("door_no")), r"\A0+(?=[0-9])", "")
    return staged.withColumns(
        {
            "customer_id": normalize_id(col("customer_id")),
            **{
                name: normalise_text(col(name))
                for name in ("name", "street", "city", "state", "country")
            },
            **{
                name: normalise_identity_number(name)
                for name in IDENTITY_NUMBER_LENGTHS
            },
            "dob": nullif(birth_date, lit(PLACEHOLDER_BIRTH_DATE.isoformat())),
            "door_no": door_no,
            "seen_on": coalesce(transaction_date, to_utc_date(col("received_at"))),
        }
    ).where(col("customer_id").isNotNull())


def compute_attribute_votes(observations: DataFrame) -> DataFrame:
    """Return the total weight, row count and last-seen date per customer id and attribute value.

    An address is treated as a single value so that parts of different addresses are never mixed.
    Every row also votes for the synthetic attribute 'row', which retains ids with no usable values.
    """
    address_part_count = size(array_compact(array(*ADDRESS_COLUMNS)))
    is_plain_street = length("street") <= MAX_PLAIN_STREET_LENGTH
    name = col("name")
    vote_records = [
        {"attribute": attribute, "value": col(attribute), "usable": True}
        for attribute in ("dob", *IDENTITY_NUMBER_LENGTHS)
    ]
    vote_records += [
        {"attribute": "name", "value": name, "usable": ~name.contains(NOTE_SEPARATOR)},
        {
            "attribute": "address",
            "value": when(address_part_count > 0, to_json(struct(*ADDRESS_COLUMNS))),
            "usable": (address_part_count == len(ADDRESS_COLUMNS)) & is_plain_street,
        },
        {"attribute": "row", "value": "", "usable": True},
    ]
    votes = observations.select(
        "customer_id",
        "weight",
        lit(1).alias("rows"),
        "seen_on",
        explode_records(vote_records),
    )
    return _aggregate_votes(
        votes.where(col("value").isNotNull()), "customer_id", ids=lit(1)
    )


def apply_survivorship(votes: DataFrame, key: str) -> DataFrame:
    """Build one profile per key. A complete address ranks above a newer, incomplete one."""

    def when_attribute(attribute: str, value: Column) -> Column:
        return when(col("attribute") == attribute, value)

    def select_best_value(attribute: str, *precedence: str) -> Column:
        best = F.max(when_attribute(attribute, struct("usable", *precedence, "value")))
        return best["value"].alias(attribute)

    address_schema = ", ".join(f"{column} string" for column in ADDRESS_COLUMNS)
    return (
        votes.groupBy(key)
        .agg(
            *[
                select_best_value(name, "weight", "seen_on")
                for name in STABLE_ATTRIBUTES
            ],
            *[
                select_best_value(name, "seen_on", "weight")
                for name in MUTABLE_ATTRIBUTES
            ],
            F.sum(when_attribute("row", col("rows"))).alias("source_rows"),
            F.sum(when_attribute("row", col("customer_ids"))).alias("customer_ids"),
            F.max("seen_on").alias("last_seen"),
        )
        .select("*", inline(array(from_json("address", address_schema))))
        .drop("address")
    )


def match_profiles(
    profiles: DataFrame, rules: Sequence[MatchRule] = MATCH_RULES
) -> DataFrame:
    """Return edges (a, b) between matching ids. Exact matches form a star graph, not all pairs."""
    name = lower("name")
    short_name = concat(left(name, lit(1)), lit(" "), substring_index(name, " ", -1))

    def build_blocking_key(rule: MatchRule) -> Column:
        key_hash = unhex(md5(to_json(struct(*rule.equal))))
        return when(all_true(not_null_rules(*rule.equal).values()), key_hash)

    match_keys = explode_records(
        {"block": build_blocking_key(rule), "text": name if rule.similar_name else ""}
        for rule in rules
    )
    name_parts = {"short_name": short_name, "given_name": substring_index(name, " ", 1)}
    block_index = materialize(
        profiles.withColumns(name_parts).select("customer_id", match_keys).dropna()
    )
    shared_blocks = block_index.groupBy("block").count().where(col("count") > 1)
    candidates = materialize(
        lookup_join(block_index, shared_blocks, "block", how="left_semi")
    )

    distinct_names = candidates.groupBy("block", "text").agg(
        F.min("customer_id").alias("customer_id")
    )
    fuzzy_edges = find_similar_pairs(distinct_names, ["block"], "text").select(
        col("a.customer_id").alias("a"), col("b.customer_id").alias("b")
    )
    return build_star_edges(candidates, "customer_id", "block", "text").unionByName(
        fuzzy_edges
    )


def resolve_person_ids(profiles: DataFrame) -> DataFrame:
    """Return (customer_id, person_id) for each id that is linked to another.

    Twins or neighbours can match on a similar name, birth date and street, so clusters with
    conflicting national ids are rematched using only the strong rules.
    """

    def assign_person_ids(edges: DataFrame) -> DataFrame:
        return components(edges).select(
            col("node").alias("customer_id"), col("component").alias("person_id")
        )

    members = materialize(
        profiles.join(assign_person_ids(match_profiles(profiles)), "customer_id")
    )
    has_conflict = F.min("aadhaar_number") != F.max("aadhaar_number")
    conflicts = (
        members.groupBy("person_id").agg(has_conflict.alias("differ")).where("differ")
    )
    consistent_members = lookup_join(members, conflicts, "person_id", how="left_anti")
    conflicting_members = lookup_join(members, conflicts, "person_id", how="left_semi")
    linked_ids = consistent_members.select("customer_id", "person_id")
    if conflicting_members.isEmpty():
        return linked_ids
    return linked_ids.unionByName(
        assign_person_ids(match_profiles(conflicting_members, STRONG_RULES))
    )


def customer_golden_record(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write one golden record per person and a crosswalk from customer_id to person_id.

    person_id is the smallest of the person's trimmed, upper-case ids. Identity numbers are written
    only as hashes.
    """
    book = Book(spark, source)
    target = open_target(spark, output)

    def read_source_table(table: str) -> DataFrame:
        if table in schemas.RAW:
            return to_bronze(book.source.read(table, schemas.RAW[table])).drop(
                "received_at"
            )
        return book.staged(table)

    observations = union_all(
        read_source_table(table).withColumn("weight", lit(weight))
        for table, weight in SOURCE_WEIGHTS.items()
    )
    votes = materialize(compute_attribute_votes(standardise_profiles(observations)))
    profiles = materialize(apply_survivorship(votes, "customer_id"))
    linked_ids = materialize(resolve_person_ids(profiles))
    person_id = coalesce("person_id", "customer_id").alias("person_id")
    crosswalk = profiles.join(linked_ids, "customer_id", "left").select(
        "customer_id", person_id
    )

    # Most people have a single id, so their profile is already the golden record.
    singletons = profiles.join(linked_ids, "customer_id", "left_anti")
    person_votes = _aggregate_votes(
        lookup_join(votes, linked_ids, "customer_id", how="inner"),
        "person_id",
        count("*"),
    )
    person_profiles = [
        singletons.withColumnRenamed("customer_id", "person_id"),
        apply_survivorship(person_votes, "person_id"),
    ]
    golden_records = union_all(person_profiles).select(
        "person_id",
        "customer_ids",
        "name",
        col("dob").cast("date").alias("dob"),
        *ADDRESS_COLUMNS,
        hash_mask(col("aadhaar_number")).alias("masked_aadhaar"),
        hash_mask(col("dl_number")).alias("masked_dl"),
        "source_rows",
        "last_seen",
    )
    tables = {GOLDEN_TABLE: golden_records, CROSSWALK_TABLE: crosswalk}
    run_concurrently(spark, lambda name: target.replace(name, tables[name]), tables)
    return target.read(GOLDEN_TABLE)


def _aggregate_votes(votes: DataFrame, key: str, ids: Column) -> DataFrame:
    """Aggregate votes per key and attribute value. ``ids`` is the customer id count expression."""
    return votes.groupBy(key, "attribute", "value", "usable").agg(
        F.sum("weight").alias("weight"),
        F.sum("rows").alias("rows"),
        ids.alias("customer_ids"),
        F.max("seen_on").alias("seen_on"),
    )
