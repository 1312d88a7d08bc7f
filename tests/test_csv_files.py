import csv
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.plans.crm import imports
from tallyhouse.plans.crm.exports import export_report
from tallyhouse.schemas import ACCOUNTS, DEALS, PRODUCTS
from tallyhouse.sources.csv_files import read_csv_records, read_text_csv
from tallyhouse.sources.warehouse import Warehouse
from tests.building import make_df
from tests.comparing import assert_rows, get_executed_plan, collect_tuples

SPECIAL_CHARACTER_TEXTS = [
    'a "b", c',
    "a\nb",
    "a\r\nb",
    "a\rb",
    " padded\t",
    "back\\",
    '\\"',
    "é😀#",
]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_special_characters_and_record_order(spark, tmp_path, line_end):
    records = [
        [text, str(index)] for index, text in enumerate(SPECIAL_CHARACTER_TEXTS * 20)
    ]
    for name, file_records in (("2.csv", records[90:]), ("1.csv", records[:90])):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [["game", "rtp"], *file_records]
            )
    df = read_text_csv(spark, str(tmp_path), ["game", "rtp"])
    assert_rows(df, [(int(index), text, index) for text, index in records])


def test_empty_and_missing_fields_are_null(spark, tmp_path):
    (tmp_path / "games.csv").write_text('rtp,other,game\n,x,""\n96\n')
    df = read_text_csv(spark, str(tmp_path / "games.csv"), ["game", "rtp", "casino"])
    assert_rows(df, [(0, None, None, None), (1, None, "96", None)])


def test_single_multiline_csv_is_read_in_parallel(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "300")
    (tmp_path / "games.csv").write_text(
        "game\n" + "".join(f'"{n}\r\n\n"\n\n' for n in range(500))
    )
    df = read_text_csv(spark, str(tmp_path), ["game"])
    assert_rows(df, [(n, f"{n}\r\n\n") for n in range(500)])
    assert spark.read.text(str(tmp_path), lineSep="\n").rdd.getNumPartitions() > 10
    plan = get_executed_plan(read_csv_records(spark, str(tmp_path)))
    assert "FileScan text" in plan and "SinglePartition" not in plan


def test_quotes_in_unquoted_fields_are_preserved_unless_they_merge_lines(
    spark, tmp_path
):
    (tmp_path / "games.csv").write_text('game\nsay "hi"\n5" reels\nDice\n')
    df = read_text_csv(spark, str(tmp_path), ["game"])
    assert_rows(df, enumerate(['say "hi"', '5" reels', "Dice"]))
    (tmp_path / "games.csv").write_text('game\n5" reels\nDice\n7" reels\n')
    with pytest.raises(Exception, match=r"\(quoting\) in \S+games.csv, line 2 to 4"):
        read_text_csv(spark, str(tmp_path), ["game"]).collect()


@pytest.mark.parametrize("content", ["", "Reels,96\nDice,97\n"])
def test_missing_header_or_file_raises(spark, tmp_path, content):
    with pytest.raises(AnalysisException):
        read_text_csv(spark, str(tmp_path / "games.csv"), ["game"])
    (tmp_path / "games.csv").write_text(content)
    with pytest.raises(ValueError, match="no header"):
        read_text_csv(spark, str(tmp_path / "games.csv"), ["game"])


def test_rejects_file_with_distant_unescaped_quotes_without_oversized_row(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    filler_lines = f"{'x' * 200},G,1\n" * 15_000
    (tmp_path / "products.csv").write_text(
        f'header\n5" gear,G,1\n{filler_lines}7" gear,G,1\nBolt,G,2\n'
    )
    lines_df = imports.read_import_folder(spark, str(tmp_path))
    bad_records_df = imports.bad_records(lines_df).drop("file_name", "target_table")
    assert_rows(bad_records_df, [(2, 15_003, "quoting", '5" gear,G,1')])
    with pytest.raises(ValueError, match="1 refused .*products.csv"):
        imports.load_csv_or_raise(lines_df, Warehouse(spark, str(tmp_path / "source")))


def test_export_report_aggregates_only_well_formed_files(spark, tmp_path):
    contents = {
        "sound.csv": 'h\r\n1,,,Acme,Won,,,1.5\r\n1,,,"A\r\nB",Won,,,2\r\n,,,,,,,',
        "header_only.csv": "h\n",
        "broken.csv": 'h\n1,,,"A\nB",Won,,,\n2,,,,Lost,soon,,\n3\n',
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    report_df = export_report(
        str(tmp_path), make_df(spark, ACCOUNTS, [{"account": "Acme"}])
    )
    expected = [
        ("Won", 2, 1, Decimal("3.50"), 8, None),
        (None, 1, 0, None, 0, None),
        (None, None, None, None, None, 4),
    ]
    assert_rows(report_df.drop("file_name"), expected)


def test_reassembles_records_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "400")
    templates = ["plain,{}", '"a\nb",{}', '"a\n\n""b""\r\nc","d\ne",{}', "", '"{}"']
    records = [templates[index % 5].format(index) for index in range(200)]
    (tmp_path / "whole.csv").write_bytes("\r\n".join(records).encode())
    (tmp_path / "open.csv").write_text('fine\n"never closed\nrest\n')
    records_by_file = {}
    for path, _, _, text in sorted(
        collect_tuples(read_csv_records(spark, str(tmp_path)))
    ):
        records_by_file.setdefault(path.rpartition("/")[2], []).append(text)
    assert records_by_file == {
        "whole.csv": records,
        "open.csv": ["fine", '"never closed', "rest"],
    }


def test_folder_load_validates_per_file_and_is_idempotent(spark, tmp_path):
    contents = {
        "accounts.csv": 'header\n"A,\nB",retail,,,,"",\n',
        "products/1.csv": "header\nGear,G,1.5\n",
        "products_2.csv": "header\nGift,F,2\nBolt,F,much\n",
        "notes.csv": "header\nanything\n",
    }
    (tmp_path / "import" / "products").mkdir(parents=True)
    for name, content in contents.items():
        (tmp_path / "import" / name).write_text(content)
    lines_df = imports.read_import_folder(spark, str(tmp_path / "import"))
    warehouse = Warehouse(spark, str(tmp_path / "source"))
    imports.load_csv(lines_df, warehouse)
    report_df = imports.load_csv(lines_df, warehouse).drop("file_name", "amount")
    expected = [
        ("accounts", 1, 0, 1),
        ("products", 1, 0, 1),
        ("products", 2, 1, 0),
        ("", 1, 1, 0),
    ]
    assert_rows(report_df, expected)
    assert_rows(
        warehouse.scan(ACCOUNTS.name), [("A,\nB", "retail", None, None, None, "", None)]
    )
    assert_rows(warehouse.scan(PRODUCTS.name), [("Gear", "G", Decimal("1.50"))])
    assert warehouse.scan(DEALS.name).count() == 0


def test_accounts_external_load_reports_rejected_files(spark, awkward_dir, folder):
    imports.accounts_external_load(spark, awkward_dir, folder)
    assert_rows(
        Warehouse(spark, folder).scan(imports.REJECTED_FILES_TABLE), [("values.csv", 6)]
    )
