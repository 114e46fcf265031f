"""Tests for resolving customers to one golden record per person. All people and IDs are synthetic."""

from datetime import date

from coverlake import schemas
from coverlake.plans.identity.duplicates import customer_near_duplicates
from coverlake.plans.identity.golden import CROSSWALK_TABLE, customer_golden_record
from tests.support import records, sha256, write_feeds

HOME_ADDRESS = {
    "door_no": "7",
    "street": "Elm Way",
    "city": "Alpha",
    "state": "North",
    "country": "Utopia",
}
ANA = {
    "name": "Ana Leeward",
    "dob": "1980-05-05",
    "src_transaction_date": "2024-01-01",
    **HOME_ADDRESS,
}
ID_NUMBER = "111122223333"


def test_person_with_multiple_ids_gets_one_golden_record(spark, warehouse, tmp_path):
    tables = {
        schemas.CUSTOMERS: [
            ANA | {"customer_id": "C1", "aadhaar_number": ID_NUMBER},
            ANA | {"customer_id": " c1", "dob": "1900-01-01", "name": "ANA  LEEWARD"},
            *[ANA | {"customer_id": "C1", "name": "Ana Leeward - calls often"}] * 3,
            ANA
            | {
                "customer_id": "C2",
                "name": "Ana Leward",
                "aadhaar_number": "1111 2222 3333",
            }
            | {"street": "New Lane", "src_transaction_date": "2025-01-01"},
            # Non-matches: a relative using the same Aadhaar number, and a namesake in another city.
            ANA | {"customer_id": "C3", "name": "Boris Leeward", "dob": "1951-02-03"},
            ANA | {"customer_id": "C4", "city": "Beta"},
            {"customer_id": "C5"},
        ],
        schemas.IDENTITIES: [{"customer_id": "C3", "aadhaar_number": ID_NUMBER}],
        schemas.DATASET: [
            {"customer_id": "C2", "city": "Gamma", "src_transaction_date": "2025-06-01"}
        ],
    }
    source = write_feeds(tmp_path / "feeds", tables)
    golden_records = records(
        customer_golden_record(spark, source, warehouse.folder.path)
    )

    people_by_id = {row["person_id"]: row for row in golden_records}
    id_counts = {
        person_id: row["customer_ids"] for person_id, row in people_by_id.items()
    }
    assert id_counts == {"C1": 2, "C3": 1, "C4": 1, "C5": 1}
    assert dict(warehouse.read(CROSSWALK_TABLE).collect())["C2"] == "C1"
    expected = HOME_ADDRESS | {
        "name": "Ana Leeward",
        "dob": date(1980, 5, 5),
        "street": "New Lane",
        "masked_aadhaar": sha256(ID_NUMBER),
        "source_rows": 7,
    }
    assert {column: people_by_id["C1"][column] for column in expected} == expected


def build_golden_records(spark, feed_dir, *profiles: dict) -> list[dict]:
    rows = [
        ANA | {"customer_id": f"C{n}"} | overrides
        for n, overrides in enumerate(profiles)
    ]
    return records(
        customer_golden_record(spark, write_feeds(feed_dir, {schemas.CUSTOMERS: rows}))
    )


def test_streets_are_matched_and_retained_without_truncation(spark, tmp_path):
    amit = {"name": "Amit Rao", "street": "Sector - 12", "door_no": "1"}
    ajit = {"name": "Ajit Rao", "street": "Sector - 47", "door_no": "2"}
    streets = [
        person["street"] for person in build_golden_records(spark, tmp_path, amit, ajit)
    ]
    assert sorted(streets) == ["Sector - 12", "Sector - 47"]


def test_conflicting_national_ids_prevent_merge_unless_licence_matches(spark, tmp_path):
    people = build_golden_records(
        spark,
        tmp_path,
        {"name": "Amit Rao", "aadhaar_number": ID_NUMBER, "dl_number": "44445555"},
        {"name": "Amit Rao", "aadhaar_number": "111122223334", "dl_number": "44445555"},
        {"name": "Ajit Rao", "aadhaar_number": "999988887777"},
    )
    assert {person["person_id"]: person["customer_ids"] for person in people} == {
        "C0": 2,
        "C2": 1,
    }


def test_every_customer_id_maps_to_exactly_one_person(spark, odd, empty, warehouse):
    golden_records = records(customer_golden_record(spark, odd, warehouse.folder.path))
    crosswalk = warehouse.read(CROSSWALK_TABLE).collect()
    assert (
        len(dict(crosswalk))
        == len(crosswalk)
        == sum(row["customer_ids"] for row in golden_records)
    )
    person_ids = {row.person_id for row in crosswalk}
    assert sorted(person_ids) == sorted(row["person_id"] for row in golden_records)
    assert customer_golden_record(spark, empty).isEmpty()


def test_merges_most_near_duplicates_without_overmerging(spark, medium, warehouse):
    person_count = customer_golden_record(spark, medium, warehouse.folder.path).count()
    crosswalk = dict(warehouse.read(CROSSWALK_TABLE).collect())
    pairs = customer_near_duplicates(spark, medium).collect()
    is_merged = [
        crosswalk[a.strip().upper()] == crosswalk[b.strip().upper()]
        for a, b, *_ in pairs
    ]
    assert sum(is_merged) >= 0.8 * len(is_merged) > 0
    assert person_count >= 0.9 * len(crosswalk)
