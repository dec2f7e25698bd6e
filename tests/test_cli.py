import zipfile

from feewright.cli import main
from tests.support.tables import make_edit, make_visit, write_tables
from tests.support.workbooks import build_ledger_workbook


def test_pay_folder_with_single_workbook(spark, tmp_path, capsys):
    workbook = tmp_path / "ledger.xlsx"
    output_dir = tmp_path / "out"
    workbook.write_bytes(
        build_ledger_workbook(
            [make_visit(0, confirmed="NAO"), make_visit(1, payee=None)]
        )
    )
    args = [
        "pay-folder",
        str(workbook),
        str(output_dir),
        "--run-date",
        "2024-02-29",
        "--include-unconfirmed",
    ]

    assert main([*args, "--strict"]) == 1
    assert "no_payee" in capsys.readouterr().err
    assert main(args) == 0
    (archive,) = output_dir.glob("*.zip")
    assert zipfile.ZipFile(archive).namelist() == [
        "Honorario_medico_Ana Souza_2024-02-29.xlsx",
        "Texto_para_email.txt",
    ]
    assert main(["table", str(output_dir / "quarantine")]) == 0
    assert "no_payee" in capsys.readouterr().out


def test_pay_month_and_reconcile_archive(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        visit_ledger=[make_visit(1)],
        ledger_edits=[make_edit(1, 2, 1, "insert", payee="Bia")],
    )
    ledger_path = f"{data_dir}/visit_ledger.parquet"
    edits_path = f"{data_dir}/ledger_edits.parquet"
    assert (
        main(
            [
                "pay-month",
                ledger_path,
                f"{data_dir}/book",
                "--run-date",
                "2023-05-02",
                "--edits",
                edits_path,
            ]
        )
        == 0
    )
    (archive,) = tmp_path.glob("book/runs/2023-05-02/*.zip")
    assert main(["reconcile", str(archive), ledger_path, f"{data_dir}/checked"]) == 0
    assert {"agrees", "not_due"} <= set(
        capsys.readouterr().out.replace("|", " ").split()
    )


def test_list_queries_and_save_result(spark, small_data, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "run_control_totals" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "run_control_totals",
                small_data,
                "--save",
                str(tmp_path / "totals"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "totals")).count() == 6
