import gzip
import os
import uuid
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from cytobin.errors import CytobinError, DataQualityError, StoreConflictError
from cytobin.operators.annotations import validate_sample_sheet
from cytobin.operators.catalogs import catalog_site_files
from cytobin.operators.regions import index_regions, tile_chromosomes
from cytobin.plans.discovery import INVENTORY_FILE, discover_files
from cytobin.plans.ingest import ingest_sites
from cytobin.scaling.preferences import scoped_conf_default
from cytobin.sources.file_tasks import list_folders, read_blocks, rename_files
from cytobin.sources.raw_files import list_files, read_lines, walk_files, with_locations
from cytobin.sources.study import Study
from tests.comparison import assert_same_rows, collect_sorted_rows


def write_files(folder: Path, contents: dict[str, str]) -> str:
    for name, text in contents.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(folder)


def mount_hadoop_path(spark, folder: Path) -> str:
    """Mount the folder in ViewFs and return a URI that only the session's Hadoop client can open."""
    mount_table = f"m{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./mount", folder.as_uri()
    )
    return f"viewfs://{mount_table}/mount"


def test_numbers_lines_across_splits_and_preserves_blank_lines(spark, tmp_path):
    lines = ["" if number % 50 == 0 else f"line {number}" for number in range(1, 402)]
    names = ["a b+é%.allc.tsv", "deep/c.allc.tsv.gz"]
    folder = write_files(
        tmp_path,
        {**dict.fromkeys(names, "\n".join(lines)), "c.allc.tsv.gz.tbi": "index"},
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        actual = Study(spark, sources={"site_lines": folder, "file_listing": folder})[
            "site_lines"
        ].collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(actual) == [
        (f"/{name}", line_no, text)
        for name in names
        for line_no, text in enumerate(lines, start=1)
    ]


@pytest.mark.parametrize("piece_bytes", [1, 7])
def test_reads_all_remote_lines_regardless_of_split_boundaries(
    spark, tmp_path, piece_bytes
):
    names = ["[0]/{a,b}*.tsv", "_b.tsv.gz"]
    lines = ["γδ", "", "longer than a piece", "x", "", "end"]
    contents = {
        **dict.fromkeys(names, "γδ\r\n\r\nlonger than a piece\nx\r\rend"),
        "empty": "",
        "bare.gz": "",
    }
    remote_uri = mount_hadoop_path(spark, Path(write_files(tmp_path, contents)))
    listing_df = with_locations(list_files(spark, remote_uri, remote_uri), remote_uri)
    with scoped_conf_default(
        spark, "spark.sql.files.maxPartitionBytes", str(piece_bytes)
    ):
        lines_df = read_lines(listing_df)
    assert collect_sorted_rows(lines_df) == [
        (f"/{name}", line_no, text)
        for name in names
        for line_no, text in enumerate(lines, start=1)
    ]
    assert read_lines(listing_df.filter("size_bytes = 0")).collect() == []


def test_truncated_gzip_raises_error_with_file_name(spark, tmp_path):
    # Simulate a copy that was interrupted halfway.
    compressed = gzip.compress("\n".join(map(str, range(5000))).encode())
    (tmp_path / "A.tsv.gz").write_bytes(compressed[: len(compressed) // 2])
    with pytest.raises(Py4JJavaError, match="A.tsv.gz can't be read to its end"):
        read_lines(walk_files(spark, str(tmp_path)))


def test_catalogs_directory_without_reading_file_contents(spark, tmp_path):
    names = [
        "staged/IR01_A.allc.tsv.gz",
        "staged/IR01-A.allc.tsv.gz",
        "staged/IR01_B.allc.tsv",
        "x/IR01_B.allc.tsv",
    ]
    listing_df = Study(
        spark,
        sources={"file_listing": write_files(tmp_path, dict.fromkeys(names, "x"))},
    )["file_listing"]
    assert not any(str(tmp_path) in path for path in listing_df.inputFiles())
    actual = collect_sorted_rows(
        catalog_site_files(listing_df), "folder", "cell_id", "files"
    )
    assert actual == [("/staged", "IR01__A", 2), ("/x", "IR01__B", 1)]


def test_empty_and_hidden_files_are_listed(spark, tmp_path):
    folder = write_files(tmp_path, {"staged/IR01_B.allc.tsv": "x", "_old/.notes": "xy"})
    (tmp_path / "staged" / "IR01_A.allc.tsv.gz").touch()
    listing_df = Study(spark, sources={"file_listing": folder})["file_listing"]
    sizes = {
        "/_old/.notes": 2,
        "/staged/IR01_A.allc.tsv.gz": 0,
        "/staged/IR01_B.allc.tsv": 1,
    }
    assert dict(collect_sorted_rows(listing_df, "file_path", "size_bytes")) == sizes
    mtime = (
        listing_df.filter("size_bytes = 2")
        .selectExpr("unix_seconds(modified_at)")
        .first()[0]
    )
    assert mtime == int((tmp_path / "_old" / ".notes").stat().st_mtime)
    assert collect_sorted_rows(catalog_site_files(listing_df), "cell_id") == [
        ("IR01__A",)
    ]


def test_tasks_list_files_recursively_on_any_file_system(spark, tmp_path, monkeypatch):
    names = [
        "top.tsv",
        "a b+é%/_hidden/.deep",
        *(f"cells/{number % 3}/{number}.tsv" for number in range(12)),
    ]
    folder = write_files(
        tmp_path / "in (1)",
        {**dict.fromkeys([*names, ".top.tsv.crc"], "x"), "cells/[0]/empty": ""},
    )
    Path(folder, "linked").symlink_to(Path(folder, "a b+é%"))
    Path(folder, "broken").symlink_to(Path(folder, "absent"))
    Path(folder, "bare").mkdir()
    remote_uri = f"{mount_hadoop_path(spark, tmp_path)}/in (1)"
    driver_row_counts = []
    create_dataframe = spark.createDataFrame
    monkeypatch.setattr(
        spark,
        "createDataFrame",
        lambda rows: driver_row_counts.append(len(rows)) or create_dataframe(rows),
    )

    remote_rows = collect_sorted_rows(list_files(spark, remote_uri, remote_uri))
    sizes = {f"/{name}": 1 for name in [*names, "linked/_hidden/.deep"]}
    assert {path: size for path, size, _ in remote_rows} == {
        **sizes,
        "/cells/[0]/empty": 0,
    }
    assert collect_sorted_rows(list_files(spark, folder, folder)) == remote_rows
    assert driver_row_counts == [1, 1]
    assert list_files(spark, f"{remote_uri}/cells/[01]").count() == 8
    with pytest.raises(CytobinError, match="doesn't exist"):
        list_files(spark, f"{remote_uri}/absent")


def test_discovery_inventories_remote_files_and_detects_changes(spark, tmp_path, out):
    sites_dir = "main/7_IR01_Met/sites"
    expected = {
        f"{sites_dir}/A_allc.gz": ("raw_site", "IR01__A", None),
        f"{sites_dir}/A_allc.gz.tbi": ("index", None, None),
        f"{sites_dir}/B_allc.gz": ("raw_site", "IR01__B", "no_index"),
        f"{sites_dir}/B_allc.gz.tbi": ("index", None, "empty"),
        f"{sites_dir}/C_allc.gz": ("raw_site", "IR01__C", "stale_index"),
        f"{sites_dir}/C_allc.gz.tbi": ("index", None, None),
        f"{sites_dir}/D_allc.gz.tbi": ("index", None, "orphaned_index"),
        "spare/7_NR02_Met/cov_dedup_probability/A.cov.gz": (
            "coverage",
            "NR02__A",
            None,
        ),
        "spare/misc/cov_dedup_probability/A.cov.gz": ("coverage", None, "no_sample"),
        "staged/_old/IR01-A.allc.tsv": ("site", "IR01__A", "hidden"),
        "notes.txt": ("other", None, None),
    }
    input_dir = Path(
        write_files(
            tmp_path / "in",
            {path: "x" * (row[2] != "empty") for path, row in expected.items()},
        )
    )
    os.utime(input_dir / sites_dir / "C_allc.gz.tbi", (0, 0))
    sources = {"file_listing": mount_hadoop_path(spark, input_dir)}
    inventory = discover_files(Study(spark, sources=sources), out).collect()
    assert {
        row.file_path[1:]: (row.kind, row.cell_id, row.problem) for row in inventory
    } == expected

    (input_dir / "notes.txt").unlink()
    write_files(
        input_dir, {f"{sites_dir}/B_allc.gz.tbi": "index", "staged/IR01_E.allc.tsv": ""}
    )
    discover_files(Study(spark, sources=sources), out)
    changes = {
        f"/{sites_dir}/B_allc.gz.tbi": "modified",
        "/notes.txt": "removed",
        "/staged/IR01_E.allc.tsv": "added",
    }
    assert dict(collect_sorted_rows(out.latest().read("changes"))) == changes
    saved_listing_df = Study(
        spark, sources={"file_listing": (out.latest() / INVENTORY_FILE).path}
    )["file_listing"]
    assert collect_sorted_rows(
        catalog_site_files(saved_listing_df).filter("folder = '/staged'"), "cell_id"
    ) == [("IR01__E",)]


def test_tasks_rename_and_read_hidden_files(spark, frame, tmp_path):
    remote_uri = mount_hadoop_path(
        spark,
        Path(write_files(tmp_path, {"plain": "0123456789", "taken": "x", "empty": ""})),
    )
    renames_df = frame(
        "location string, target string",
        [(f"{remote_uri}/plain", f"{remote_uri}/_hidden")],
    )
    assert rename_files(renames_df) == rename_files(renames_df) == 1
    with pytest.raises(Py4JJavaError, match="can't be renamed"):
        rename_files(
            frame(
                "location string, target string",
                [(f"{remote_uri}/_hidden", f"{remote_uri}/taken")],
            )
        )
    blocks = collect_sorted_rows(
        read_blocks(walk_files(spark, remote_uri), block_bytes=4),
        "size_bytes",
        "offset",
        "data",
    )
    assert blocks == [(1, 0, b"x"), (10, 0, b"0123"), (10, 4, b"4567"), (10, 8, b"89")]
    assert list_folders(frame("location string", [(f"{remote_uri}/gone",)])).isEmpty()


def test_reingest_deletes_rows_for_emptied_files_and_keeps_rows_for_missing_files(
    spark, tmp_path, out
):
    line = "chr1\t5\t+\tCGA\t1\t2\n"
    folder = write_files(
        tmp_path / "in",
        {"A.tsv": line * 2, "B.tsv.gz": line, "C.tsv": line * 5, "D.tsv": line},
    )
    ingest_sites(Study(spark, sources={"site_lines": folder}), out)
    write_files(tmp_path / "in", {"A.tsv": "", "B.tsv.gz": ""})
    Path(folder, "D.tsv").unlink()
    assert collect_sorted_rows(
        ingest_sites(Study(spark, sources={"site_lines": folder}), out), "cell_id"
    ) == [*zip("CCCCCD")]


def test_ingests_site_files_with_any_extension_and_logs_skipped_files(
    spark, tmp_path, out, caplog
):
    line = "chr1\t5\t+\tCGA\t1\t2"
    ingested_files = dict.fromkeys(
        ["IR01_A.allc.tsv.gz", "IR01_C.txt", "_E.tsv", ".F.tsv.gz"], line
    )
    skipped_files = {
        "IR01_D.tsv": "",
        **dict.fromkeys(
            ["_SUCCESS", ".G.tsv.x7", "H.tsv._COPYING_", "_temporary/I.tsv"], line
        ),
    }
    sites_df = ingest_sites(
        Study(
            spark,
            sources={
                "site_lines": write_files(
                    tmp_path / "_in", ingested_files | skipped_files
                )
            },
        ),
        out,
    )
    assert collect_sorted_rows(sites_df, "cell_id", "mc") == [
        (".F", 1),
        ("IR01__A", 1),
        ("IR01__C", 1),
        ("_E", 1),
    ]
    assert all(substring in caplog.text for substring in ("5 files", *skipped_files))


@pytest.mark.parametrize(
    "name, separator", [("sheet.csv", ","), ("sheet.tsv", "\t"), ("sheet.tab.gz", "\t")]
)
def test_reads_sample_sheet_as_strings_with_delimiter_from_extension(
    spark, tmp_path, name, separator
):
    write_files(
        tmp_path,
        {name: "sample_id;condition\n007; ir \nNA;NR\n".replace(";", separator)},
    )
    sheet_df = Study(spark, sources={"sample_sheet": str(tmp_path / name)})[
        "sample_sheet"
    ]
    assert collect_sorted_rows(validate_sample_sheet(sheet_df)) == [
        ("", None, 1, "empty_id"),
        ("007", "IR", 1, "ok"),
    ]
    with pytest.raises(DataQualityError, match="condition"):
        validate_sample_sheet(sheet_df.drop("condition"))


def test_regions_from_text_keep_their_numeric_order(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "regions.csv": "feature_no,feature,chr,start,end\n10,b,chr1,0,5000\n9,a,chr2,0,5000\n"
        },
    )
    features_df = Study(
        spark, sources={"retained_regions": str(tmp_path / "regions.csv")}
    )["retained_regions"]
    assert collect_sorted_rows(
        index_regions(features_df).valid, "feature_index", "feature"
    ) == [(0, "a"), (1, "b")]


def test_chromosome_sizes_are_read_from_text(spark, tmp_path):
    write_files(tmp_path, {"genome.sizes": "chr1\t10000\nchr2\t5001\n"})
    sizes_df = Study(spark, sources={"chrom_sizes": str(tmp_path / "genome.sizes")})[
        "chrom_sizes"
    ]
    expected = [
        ("chr1", 0, 0, 5000),
        ("chr1", 1, 5000, 10000),
        ("chr2", 0, 0, 5000),
        ("chr2", 1, 5000, 5001),
    ]
    assert collect_sorted_rows(tile_chromosomes(sizes_df)) == expected


@pytest.mark.parametrize("name", ["table.csv", "table.tsv.gz"])
def test_delimited_text_round_trips(frame, out, name):
    # Synthetic values covering the characters that delimited formats tend to corrupt.
    values = [
        None,
        "",
        " ",
        ' a "b" ',
        '""',
        "\\",
        '\\"',
        "#x",
        "a,b\tc",
        "\n",
        "a\r\nb",
        "a\r",
        "γδ T",
        "null",
    ]
    df = frame(
        "text string, value float",
        [(text, 0.1 * i or None) for i, text in enumerate(values)],
    )
    assert_same_rows(out.write(name, df), df)


def test_interrupted_publish_keeps_previous_version_as_latest(out):
    with out.publish() as first:
        first.write_json("result.json", {"run": "first"})
    with pytest.raises(KeyboardInterrupt), out.publish() as second:
        second.write_json("result.json", {"run": "second"})
        raise KeyboardInterrupt
    assert out.latest().read_json("result.json") == {"run": "first"}
    with pytest.raises(StoreConflictError):
        first.write_json("result.json", {"run": "again"})


def test_full_snapshot_supersedes_earlier_appends(frame, out):
    assert out.read_parts("rows", "value int").isEmpty()
    for value, is_append in ((1, True), (2, False), (3, True)):
        with out.publish(addition=is_append) as version:
            version.write("rows", frame("value int", [(value,)]))
    assert collect_sorted_rows(out.read_parts("rows", "value int")) == [(2,), (3,)]
