"""Test CSV ingestion and export. All malformed lines are synthetic."""

from datetime import date
from pathlib import Path

from shelfledger.plans import exports
from tests.compare import assert_rows, list_data_files


def test_ingest_casts_columns_and_reports_malformed_lines_and_ignored_files(
    spark, tmp_path, out, reported
):
    files = {
        "2019.csv": [
            "ItemCode,WhsCode,OnHand,IsCommited,OnOrder,AvgPrice,ValidFor,RecordDate",
            '"A, 1",W,1 200,"1,5",,2.5,Y,2019-Jan-31',
            "",
            "A;W;1;0;0;0;Y;2019-Jan-31",
        ],
        "2020.csv": ["B,W,DC,0,0,0,N,2020-01-31"],
        "2020 (a+b).csv": ["C,W,1,0,0,0,Y,2020-Jan-31"],
    }
    landing_dir = tmp_path / "arrived"
    landing_dir.mkdir()
    for name, lines in files.items():
        (landing_dir / name).write_text("\r\n".join(lines), encoding="utf-8-sig")

    ingested_df = exports.ingest_year_exports(
        spark, "unused", csv_dir=str(landing_dir), output_dir=out
    )

    assert_rows(
        ingested_df.drop("line_id"),
        [
            (2019, "A,1", "W", 1200.0, None, None, 2.5, "Y", date(2019, 1, 31)),
            (2020, "B", "W", None, 0.0, 0.0, 0.0, "N", None),
        ],
    )
    partitions = {path.name for path in Path(out, exports.EXPORTS_TABLE).glob("Year=*")}
    assert partitions == {"Year=2019", "Year=2020"}
    malformed_df = spark.read.parquet(f"{out}/{exports.MALFORMED_FOLDER}").drop(
        "line_id"
    )
    assert_rows(malformed_df, [("2019.csv", "A;W;1;0;0;0;Y;2019-Jan-31")])
    assert_rows(
        spark.read.parquet(f"{out}/{exports.IGNORED_FOLDER}"), [("2020 (a+b).csv",)]
    )
    assert "2020 (a+b).csv" in reported()


def test_wide_sheet_is_exported_as_csv_with_header_partitioned_by_year(
    spark, tables, out
):
    stock = [("N", 0.0, 2024), ("X", 2.0, 2024), ("Y", 3.0, 2024), ("S", 4.0, 2025)]
    history = [
        {
            "itemcode": 'A,"1"',
            "whscode": warehouse,
            "onhand": qty,
            "recorddate": date(year, 1, 5),
        }
        for warehouse, qty, year in stock
    ]
    exports.export_wide_sheet(
        spark, tables(stock_history=history), ["N", "S"], output_dir=out
    )

    def read_partition_lines(year: int) -> list[str]:
        (file,) = list_data_files(f"{out}/{exports.WIDE_SHEET_FOLDER}/Year={year}")
        return Path(file).read_text().splitlines()

    header = "ItemCode,N,S,other_stock,date_text"
    assert read_partition_lines(2024) == [header, '"A,""1""",0.0,,5.0,2024-Jan-05']
    assert read_partition_lines(2025) == [header, '"A,""1""",,4.0,,2025-Jan-05']
