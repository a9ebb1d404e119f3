"""CSV files as they land, on small files made up for the tests."""

import datetime as dt

import pytest

from goldmeld.plans.loads import land_files, loaded_values
from goldmeld.presets import SUPPLIER
from goldmeld.sources.landing import LandedFile
from goldmeld.sources.records import csv_records, file_lines
from goldmeld.sources.staging import read_staging_csv
from goldmeld.sources.store import TableStore

HEADER = ",".join(SUPPLIER.columns)


@pytest.fixture
def landing(tmp_path):
    def write(name, *lines, day=1):
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
        return LandedFile(name, str(tmp_path / name), dt.datetime(2025, 1, day))

    return write


def test_late_replayed_and_broken_files(spark, landing, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    march = landing("march.csv", HEADER, 's1,"Acme, ""Ltd""",Ann,,,"1 Main St\nTown",Peru', "s2,  Beta   Co ,,,,,", day=2)
    short = landing("april.csv", HEADER, "s3,Good Row,,,,,", "s4,Short Row,,", day=3)
    other = landing("may.csv", HEADER.replace("country", "nation"), "s5,E,,,,,", day=4)
    empty = landing("june.csv", "", day=5)
    verdicts = {r["file_name"]: (r["verdict"], r["fault"], r["n_rows"]) for r in land_files(store, SUPPLIER, [march, short, other, empty]).collect()}
    assert verdicts == {
        "march.csv": ("taken", None, 2),
        "april.csv": ("rejected", "other number of columns in record 3", 0),
        "may.csv": ("rejected", "other columns in the header", 0),
        "june.csv": ("rejected", "no header", 0),
    }
    # An older month lands later, with a row that breaks a constraint; march comes again,
    # and april comes corrected.
    january = landing("january.csv", HEADER, ",No Key,,,,,", "s6,Late,,,,,", day=6)
    fixed = landing("april.csv", HEADER, "s3,Good Row,,,,,", "s4,Long Row,,,,,", day=7)
    again = land_files(store, SUPPLIER, [january, march._replace(landed_at=dt.datetime(2025, 1, 9)), fixed]).collect()
    assert sorted((r["file_name"], r["verdict"], r["first_id"]) for r in again) == [
        ("april.csv", "taken", 5), ("january.csv", "taken", 3), ("march.csv", "replayed", None),
    ]
    assert [r["verdict"] for r in land_files(store, SUPPLIER, [january, fixed]).collect()] == ["replayed"] * 2
    loaded = {r["id"]: (r["values"][:2], r["created_date"].day) for r in loaded_values(store, [SUPPLIER]).collect()}
    assert loaded == {
        1: (["s1", 'Acme, "Ltd"'], 2), 2: (["s2", "Beta Co"], 2), 4: (["s6", "Late"], 6),
        5: (["s3", "Good Row"], 7), 6: (["s4", "Long Row"], 7),
    }
    assert [r["id"] for r in store.read("supplier_quarantine").collect()] == [3]


@pytest.fixture
def small_blocks(spark):
    """Files are read in blocks of 4 kB, so that values and records lie across them."""
    sizes = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "4096"}
    before = {name: spark.conf.get(name) for name in sizes}
    for name, size in sizes.items():
        spark.conf.set(name, size)
    yield
    for name, size in before.items():
        spark.conf.set(name, size)


def test_one_file_is_read_by_several_tasks(spark, landing, tmp_path, small_blocks):
    towns = ["Lima", "Cusco\nPeru", "\n\r\n, \n" * 9 + "Ica", 'The ""Old"" Town,\n"",""']
    rows = [f's{i},5" Pipes,Ann,,,"{towns[i % 4]}",Peru' for i in range(400)]
    file = landing("march.csv", HEADER, "", *rows, "")
    assert file_lines(spark, file.path).rdd.getNumPartitions() > 4
    store = TableStore(spark, str(tmp_path / "tables"))
    assert [tuple(r)[3:] for r in land_files(store, SUPPLIER, [file]).collect()] == [("taken", None, 400, 1)]
    loaded = {r["id"]: r["values"] for r in loaded_values(store, [SUPPLIER]).collect()}
    assert [loaded[i][:2] for i in range(1, 401)] == [[f"s{i}", '5" Pipes'] for i in range(400)]


def test_value_longer_than_a_block(spark, landing, small_blocks):
    towns = ["Lima", '""\r\n,\n' * 2000, "Ica\n"]
    file = landing("may.csv", HEADER, *[f's{i},A,,,,"{town}",Peru' for i, town in enumerate(towns)])
    assert [r["position"] for r in csv_records(file_lines(spark, file.path)).where("leads").collect()] == [0]
    read = {r["supplier_id"]: r["address"] for r in read_staging_csv(spark, file.path, SUPPLIER).collect()}
    assert read == {f"s{i}": town.replace('""', '"') for i, town in enumerate(towns)}


@pytest.mark.parametrize("heads", [1, 3])
def test_file_in_pieces(spark, tmp_path, heads):
    for i in range(3):
        lines = [HEADER] * (i < heads) + [f's{i},"A\nB",,,,,', f"t{i},C,,,,,", ""]
        (tmp_path / f"part-{i}.csv").write_bytes("\r\n".join(lines).encode())
    read = read_staging_csv(spark, str(tmp_path), SUPPLIER).select("supplier_id").collect()
    assert sorted(r[0] for r in read) == ["s0", "s1", "s2", "t0", "t1", "t2"]
