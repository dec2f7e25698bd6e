"""Tests for reconciling an archive with the ledger. Archive corruption is simulated."""

import shutil
import zipfile

import pytest

from feewright.conventions import ARCHIVE_FILE, NOTICE_FILE
from feewright.limits import Limits
from feewright.plans.payment_run import RunOptions, pay_ledger, read_published_archive
from feewright.plans.reconciliation import reconcile
from feewright.sources.archives import ArchiveError, read_members
from feewright.storage.table import Table
from tests.support.compare import assert_rows_equal
from tests.support.tables import RUN_DATE, create_df, make_visit

ROWS = [make_visit(n, payee=payee) for n, payee in enumerate("abcccccc")]


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Publish a five-volume archive: one each for payees a and b, two for c, and one for the notice."""
    folder = tmp_path_factory.mktemp("published")
    limits = Limits(sheet_rows=5, volume_bytes=3_000)
    pay_ledger(
        create_df(spark, "visit_ledger", ROWS),
        str(folder),
        RUN_DATE,
        RunOptions(limits=limits),
    )
    return folder


@pytest.fixture
def volumes(published, tmp_path):
    folder = shutil.copytree(published, tmp_path / "run")
    return [folder / ARCHIVE_FILE, *sorted(folder.glob("*/*.zip"))]


def check(spark, volumes, tmp_path, rows=ROWS):
    result_df = reconcile(
        str(volumes[0]), create_df(spark, "visit_ledger", rows), str(tmp_path / "out")
    )
    faults_df = Table(spark, str(tmp_path / "out/faults")).read()
    return dict(result_df.select("payee", "status").collect()), set(
        faults_df.select("fault", "payee").collect()
    )


def rewrite_zip(volume, transform):
    with zipfile.ZipFile(volume) as source_zip:
        members = {
            name: transform(source_zip.read(name)) for name in source_zip.namelist()
        }
    with zipfile.ZipFile(volume, "w") as target_zip:
        for name, content in members.items():
            target_zip.writestr(name, content)


def test_writes_all_differences_without_modifying_archive(spark, volumes, tmp_path):
    original_contents = [volume.read_bytes() for volume in volumes]
    rows = [
        ROWS[0],
        make_visit(1, payee="d"),
        *ROWS[2:-1],
        make_visit(7, payee="c", visit_label=None),
    ]
    expected_statuses = {
        "a": "agrees",
        "b": "not_due",
        "c": "detail_differs",
        "d": "missing",
    }
    assert check(spark, volumes, tmp_path, rows) == (expected_statuses, set())
    differences_df = (
        Table(spark, str(tmp_path / "out/differences"))
        .read()
        .select("payee", "row_id", "change")
    )
    assert_rows_equal(
        differences_df, [("b", 1, "removed"), ("d", 1, "added"), ("c", 7, "changed")]
    )
    assert (
        len(volumes) == 5
        and [volume.read_bytes() for volume in volumes] == original_contents
    )


def test_reports_missing_and_corrupt_volumes(spark, volumes, tmp_path):
    volumes[1].write_bytes(volumes[1].read_bytes()[:100])
    volumes[2].unlink()
    expected_faults = {
        ("unreadable_volume", None),
        ("missing_volume", None),
        *(("missing_statement", payee) for payee in "bc"),
    }
    assert check(spark, volumes, tmp_path) == (
        {"a": "agrees", "b": "missing", "c": "missing"},
        expected_faults,
    )
    with pytest.raises(ArchiveError, match="missing_volume"):
        read_members(read_published_archive(spark, str(volumes[0].parent)))


def test_detects_corrupt_statement_and_tampered_notice(spark, volumes, tmp_path):
    rewrite_zip(volumes[1], lambda workbook: workbook[:50])
    rewrite_zip(volumes[3], lambda workbook: workbook)
    rewrite_zip(volumes[4], lambda notice: notice.replace(b"R$150.00", b"R$1500.00"))
    expected_statuses = {"a": "amount_differs", "b": "missing", "c": "agrees"}
    assert check(spark, volumes, tmp_path) == (
        expected_statuses,
        {("unreadable_statement", "b")},
    )


@pytest.mark.parametrize("fault", ["missing_notice", "unreadable_notice"])
def test_no_payee_reconciles_when_notice_is_missing_or_truncated(
    spark, volumes, tmp_path, fault
):
    assert zipfile.ZipFile(volumes[4]).namelist() == [NOTICE_FILE]
    if fault == "missing_notice":
        volumes[4].unlink()
    else:
        rewrite_zip(volumes[4], lambda notice: notice[:-10])
    assert check(spark, volumes, tmp_path) == (
        dict.fromkeys("abc", "amount_differs"),
        {(fault, None)},
    )
