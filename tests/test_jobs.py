"""End-to-end jobs over ZIP archives and message files written by the tests.

All messages and archives here are made up for the tests.
"""

from __future__ import annotations

import io
import os
import zipfile

import pytest

from mailframe.plans import configured, jobs
from mailframe.sources.tables import SchemaMismatch, read_email_table
from tests.conftest import canonical_rows


def message(i: int) -> bytes:
    return (
        f"Message-ID: <m{i}@example.org>\nFrom: sender{i % 3}@example.org\n"
        f"To: user{i % 4}@example.org, User Five\nCc: user{i % 2}@example.org\n"
        f"Subject: note {i}\n\nbody of note {i} with words"
    ).encode()


def write_archive(folder: str, name: str, entries: dict[str, bytes]) -> str:
    path = os.path.join(folder, name)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for n, data in entries.items():
            zf.writestr(n, data)
    return path


@pytest.fixture()
def archive_folder(scratch_dir):
    folder = os.path.join(scratch_dir, "archives")
    os.makedirs(folder)
    write_archive(
        folder,
        "a_xml.zip",
        {
            "a/manifest.xml": b"<x/>",
            "a/mail/1.eml": message(1),
            "a/mail/2.eml": message(2),
            "a/mail/3.EML": message(3),
            "a/mail/4.eml.txt": message(4),
            "a/junk.pst": b"not a mailbox",
            "a/mail/5.eml": b"junkword",
            "old.eml/": b"",
        },
    )
    write_archive(folder, "b_xml.zip", {"b/mail/6.eml": message(6), "b/mail/7.eml": b""})
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("c/mail/8.eml", message(8))
    with open(os.path.join(folder, "c_xml.zip"), "wb") as fh:
        fh.write(buf.getvalue()[: len(buf.getvalue()) // 2])
    return folder


def test_ingest_archives_job(spark, archive_folder, scratch_dir):
    out = os.path.join(scratch_dir, "emails")
    stats = jobs.ingest_archives_job(spark, archive_folder, out, "eml", glob="*.zip")
    assert stats == {"success_count": 3, "failure_count": 3}
    emails = read_email_table(spark, out)
    assert sorted(r.messageId for r in emails.collect()) == ["m1@example.org", "m2@example.org", "m6@example.org"]
    row = emails.where("messageId = 'm1@example.org'").first()
    assert [(r.emailAddress, r.recipientType) for r in row.recipients] == [
        ("user1@example.org", "To"),
        ("User Five", "To"),
        ("user1@example.org", "Cc"),
    ]
    failures = spark.read.parquet(jobs.failures_path_for(out)).collect()
    got = sorted((os.path.basename(r.archive), r.file_name) for r in failures)
    assert got == [("a_xml.zip", "a/mail/5.eml"), ("b_xml.zip", "b/mail/7.eml"), ("c_xml.zip", None)]
    assert all(r.reason for r in failures)
    with pytest.raises(Exception):
        jobs.ingest_archives_job(spark, archive_folder, out, "eml", glob="*.zip")


def test_format_without_decoder_yields_nothing(spark, archive_folder, scratch_dir):
    out = os.path.join(scratch_dir, "txt")
    stats = jobs.ingest_archives_job(spark, archive_folder, out, "txt", glob="*.zip")
    assert stats["success_count"] == 0
    assert stats["failure_count"] == 1  # only the unreadable archive


def test_average_and_top_recipient_jobs(spark, scratch_dir):
    from mailframe.schema import EMAIL_SCHEMA

    rows = [
        ("a", None, "tide tables for May", "kay", [("Io", "Bcc"), ("Bo", "To"), ("Io", "To")]),
        ("b", "s", None, "kay", [("Bo", "To")]),
        ("c", "s", "six words are in this note\n", None, []),
        ("d", "s", "late", "lu", [("Io", "To"), ("Cy", "other"), ("Di", "Cc"), ("Bo", "To")]),
        ("e", "s", "", "lu", [("Di", "Cc"), ("Al", "To")]),
    ]
    src = os.path.join(scratch_dir, "src")
    spark.createDataFrame(rows, EMAIL_SCHEMA).write.parquet(src)
    assert jobs.average_length_job(spark, src, os.path.join(scratch_dir, "avg")) == 3.0
    for n, expected in ((4, [("Bo", 3.0), ("Io", 2.5), ("Al", 1.0), ("Di", 1.0)]), (1, [("Bo", 3.0)]), (0, [])):
        out = os.path.join(scratch_dir, f"top{n}")
        jobs.top_recipients_job(spark, src, out, n)
        assert [tuple(r) for r in spark.read.parquet(out).collect()] == expected
    with pytest.raises(Exception):
        jobs.average_length_job(spark, src, os.path.join(scratch_dir, "avg"))


def test_empty_table_average_is_null(spark, scratch_dir):
    from mailframe.schema import EMAIL_SCHEMA

    src = os.path.join(scratch_dir, "empty")
    spark.createDataFrame([], EMAIL_SCHEMA).write.parquet(src)
    assert jobs.average_length_job(spark, src, os.path.join(scratch_dir, "avg")) is None


def test_read_email_table_refuses_other_schemas(spark, scratch_dir):
    bad = os.path.join(scratch_dir, "bad")
    spark.createDataFrame([("a", 1)], "messageId string, subject int").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        read_email_table(spark, bad)


def test_configured_job_dispatch_and_errors(spark, scratch_dir, archive_folder):
    with pytest.raises(configured.ConfigError):
        configured.run_configured_job(spark, {"processor": "nope"})
    with pytest.raises(configured.ConfigError):
        configured.run_configured_job(spark, {"processor": "average", "processedPath": "/x"})
    with pytest.raises(configured.ConfigError):
        configured.run_configured_job(spark, {"outputPath": "/x"})
    props = os.path.join(scratch_dir, "job.properties")
    out = os.path.join(scratch_dir, "configured")
    with open(props, "w") as fh:
        fh.write(f"# ingest\nprocessor=preprocess\nemailsPath={archive_folder}\noutputPath={out}\nemailFormat=eml\npathGlob=*.zip\n")
    result = configured.run_configured_job(spark, props)
    assert result == {"processor": "preprocess", "success_count": 3, "failure_count": 3}


def test_archive_inventory_and_extension_counts(spark, archive_folder):
    from mailframe.operators import ingest
    from mailframe.sources.archives import archive_listing, read_binary_files

    with zipfile.ZipFile(os.path.join(archive_folder, "empty_xml.zip"), "w"):
        pass
    with open(os.path.join(archive_folder, "zero_xml.zip"), "wb"):
        pass
    listing = archive_listing(read_binary_files(spark, archive_folder, glob="*.zip"))
    inv = {os.path.basename(r.archive): r for r in ingest.archive_inventory(listing).collect()}
    assert (inv["a_xml.zip"].readable, inv["a_xml.zip"].entries, inv["a_xml.zip"].eml_entries) == (True, 8, 3)
    assert (inv["empty_xml.zip"].readable, inv["empty_xml.zip"].entries, inv["empty_xml.zip"].bytes) == (True, 0, 0)
    assert inv["c_xml.zip"].readable is False and inv["c_xml.zip"].entries is None
    counts = {r.extension: r.entries for r in ingest.archive_extension_counts(listing).collect()}
    assert counts == {"xml": 1, "eml": 5, "EML": 1, "txt": 1, "pst": 1, "": 1}


def test_split_archive_reading_matches_whole_archive_reading(spark, archive_folder, scratch_dir):
    from mailframe.operators import ingest
    from mailframe.sources.archives import archive_paths, read_binary_files

    big = {f"big/mail/{i}.eml": message(i) for i in range(40)} | {"big/readme.txt": b"x", "big/bad.eml": b""}
    write_archive(archive_folder, "big_xml.zip", big)
    whole = ingest.archive_outcomes(read_binary_files(spark, archive_folder, glob="*.zip"))
    split = ingest.archive_outcomes_by_path(archive_paths(spark, archive_folder, glob="*.zip"), partitions=5)
    cols = ["archive", "file_name", "skipped", "failed", "messageId", "subject", "body", "from", "recipients"]
    assert canonical_rows(split.select(*cols).collect()) == canonical_rows(whole.select(*cols).collect())
    out = os.path.join(scratch_dir, "split")
    stats = jobs.ingest_archives_job(spark, archive_folder, out, glob="*.zip")
    assert stats == {"success_count": 43, "failure_count": 4}


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_one_archive_is_decoded_by_many_tasks(spark, scratch_dir, monkeypatch):
    import zipfile

    from pyspark.sql import functions as F

    from mailframe.operators import ingest
    from mailframe.sources import archives

    monkeypatch.setattr(archives, "RUN_BYTES", 2000)
    folder = os.path.join(scratch_dir, "one")
    os.makedirs(folder)
    with zipfile.ZipFile(os.path.join(folder, "only_xml.zip"), "w") as zf:
        for i in range(200):
            # Every name occurs twice, with different messages.
            zf.writestr(f"m/{i // 2}.eml", message(i))
    outcomes = ingest.archive_outcomes_by_path(archives.archive_paths(spark, folder), partitions=6)
    found = outcomes.where(F.col("file_name").isNotNull()).select(F.spark_partition_id().alias("t"), "messageId").collect()
    assert len({r.t for r in found}) > 1
    assert len({r.messageId for r in found}) == len(found) == 200


def test_decoding_moves_no_file_contents(spark, archive_folder):
    from mailframe.operators import ingest
    from mailframe.sources.archives import read_binary_files

    files = read_binary_files(spark, archive_folder)
    for outcomes in (ingest.archive_outcomes(files), ingest.file_outcomes(files)):
        assert "Exchange" not in outcomes._jdf.queryExecution().executedPlan().toString()


def test_no_file_by_path_gets_lost(spark, archive_folder, scratch_dir, monkeypatch):
    from mailframe.plans import jobs as module

    open(os.path.join(archive_folder, "zero_xml.zip"), "wb").close()
    for name, opens in (("ranged", True), ("whole", False)):
        monkeypatch.setattr(module, "opens_in_tasks", lambda *_: opens)
        out = os.path.join(scratch_dir, name)
        assert jobs.ingest_archives_job(spark, archive_folder, out, glob="*.zip") == {"success_count": 3, "failure_count": 4}
        failed = spark.read.parquet(jobs.failures_path_for(out)).where("file_name IS NULL").collect()
        assert sorted(os.path.basename(r.archive) for r in failed) == ["c_xml.zip", "zero_xml.zip"]
    loose = os.path.join(scratch_dir, "loose files", "50%25 ü")
    os.makedirs(loose)
    for name, data in {"good.eml": message(1), "empty +#1.eml": b"", "other.txt": b""}.items():
        with open(os.path.join(loose, name), "wb") as fh:
            fh.write(data)
    out = os.path.join(scratch_dir, "mail")
    assert jobs.ingest_mail_files_job(spark, os.path.dirname(loose), out) == {"success_count": 1, "failure_count": 1}
    (failure,) = spark.read.parquet(jobs.failures_path_for(out)).collect()
    assert failure.file_name == f"file:{loose}/empty +#1.eml" and failure.reason


def test_archives_beyond_the_limit_of_whole_files(spark, archive_folder, scratch_dir):
    # Spark refuses the content of files above this size, here lowered from 2 GB.
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "100")
    try:
        stats = jobs.ingest_archives_job(spark, archive_folder, os.path.join(scratch_dir, "out"), glob="*.zip")
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert stats == {"success_count": 3, "failure_count": 3}


def test_every_file_of_a_delivery_is_accounted_for(spark, archive_folder, scratch_dir, monkeypatch):
    from mailframe.plans import jobs as module

    deep = os.path.join(archive_folder, "deep", "er")
    os.makedirs(deep)
    write_archive(deep, "none.zip", {})
    for name, data in {"x.eml": message(9), "bad.eml": b"junkword", "zero.eml": b"", "zero.zip": b"", "big.eml": b"x" * 5000, "n.txt": b""}.items():
        with open(os.path.join(deep, name), "wb") as fh:
            fh.write(data)
    monkeypatch.setattr(module, "MAX_MESSAGE_BYTES", 4000)
    expected = {
        "a_xml.zip": (2, 1), "b_xml.zip": (1, 1), "c_xml.zip": (0, 1), "none.zip": (0, 0), "zero.zip": (0, 1),
        "x.eml": (1, 0), "bad.eml": (0, 1), "zero.eml": (0, 1), "big.eml": (0, 1), "n.txt": (0, 0),
    }
    for name, opens in (("ranged", True), ("whole", False)):
        monkeypatch.setattr(module, "opens_in_tasks", lambda *_: opens)
        out = os.path.join(scratch_dir, name)
        assert jobs.ingest_folder_job(spark, archive_folder, out) == {"success_count": 4, "failure_count": 7}
        files = spark.read.parquet(jobs.files_path_for(out)).collect()
        assert {os.path.basename(r.path): (r.emails, r.failures) for r in files} == expected
        assert all(r.length == os.path.getsize(r.path.removeprefix("file:")) for r in files)


def test_command_runs_a_job_file_or_reports_its_failure(spark, archive_folder, scratch_dir, capsys):
    from mailframe.plans.submit import main

    out = os.path.join(scratch_dir, "out")
    settings = {"jobName": "x", "processor": "some.EmailProcessor", "emailsPath": f"{archive_folder}/*.zip", "outputPath": out, "emailFormat": "eml"}

    def run(**changes):
        path = os.path.join(scratch_dir, "job.properties")
        with open(path, "w") as fh:
            fh.writelines(f"{k}={v}\n" for k, v in (settings | changes).items() if v is not None)
        return main(["--job-config", path]), capsys.readouterr()

    for wrong in ({"processor": "Unknown"}, {"emailFormat": None}, {"jobName": None}, {"outputPath": ""}):
        status, said = run(**wrong)
        assert status == 1 and "job failed" in said.err and not os.path.exists(out)
    status, said = run()
    assert status == 0 and "success_count=3" in said.out and "failure_count=3" in said.out
    assert run()[0] == 1  # the output exists
    top = {"processor": "TopRecipientsProcessor", "processedPath": out, "outputPath": f"{out}-top"}
    assert run(**top)[0] == 1 and run(**top, topN="2")[0] == 0
    assert spark.read.parquet(f"{out}-top").count() == 2
    with pytest.raises(SystemExit):
        main([])


def test_path_schemes_in_tasks():
    from mailframe.sources.files import file_system, opens_in_tasks

    # Made-up keys: nothing is opened.
    settings = {"access_key": "a", "secret_key": "b", "region": "eu-west-1", "endpoint_override": "http://store.example"}
    for scheme in ("s3a", "s3n", "s3"):
        system, inner = file_system(f"{scheme}://bucket/50% of it/x y.zip", settings)
        assert system.type_name == "s3" and inner == "bucket/50% of it/x y.zip" and system.region == "eu-west-1"
    for path in ("/a b/c%20.zip", "file:/a b/c%20.zip", "file:///a b/c%20.zip"):
        assert file_system(path, {})[1] == "/a b/c%20.zip"
    assert opens_in_tasks("s3a://bucket/*.zip", settings) and not opens_in_tasks("viewfs://cluster/x.zip", {})


def test_a_failed_ingest_leaves_no_output(spark, archive_folder, scratch_dir, monkeypatch):
    from mailframe.plans import jobs as module

    def broken(*_):
        raise OSError("no space left")

    out = os.path.join(scratch_dir, "results", "emails")
    with monkeypatch.context() as patch:
        patch.setattr(module.ingest, "failures_from_one_table", broken)
        with pytest.raises(OSError):
            jobs.ingest_archives_job(spark, archive_folder, out, glob="*.zip")
    assert os.listdir(os.path.dirname(out)) == []
    jobs.ingest_archives_job(spark, archive_folder, out, glob="*.zip")
    assert sorted(n for n in os.listdir(os.path.dirname(out)) if n[0] != ".") == ["emails", "emails_failures"]
    assert os.path.exists(f"{out}/_SUCCESS")
    assert spark.read.parquet(out).columns == ["messageId", "subject", "body", "from", "recipients"]


def test_mailbox_format_needs_a_decoder(spark, scratch_dir):
    config = {"processor": "preprocess", "emailsPath": "/missing", "outputPath": f"{scratch_dir}/x", "emailFormat": "pst"}
    with pytest.raises(ValueError, match="decoder"):
        configured.run_configured_job(spark, config)


def test_properties_parsing():
    text = [
        "# a comment",
        "! another comment",
        "",
        "processor = topRecipients",
        "processedPath: /data/emails",
        "outputPath=/out/top=1",
        "topN=5",
        "flag",
    ]
    assert configured.parse_properties(text) == {
        "processor": "topRecipients",
        "processedPath": "/data/emails",
        "outputPath": "/out/top=1",
        "topN": "5",
        "flag": "",
    }
    assert configured.validate({"processor": "topRecipients", "processedPath": "a", "outputPath": "b"})[0] == "topRecipients"


def test_a_delivery_is_listed_by_tasks(spark, scratch_dir, monkeypatch):
    from mailframe.sources.archives import archive_paths, listed_files

    folder = os.path.join(scratch_dir, "delivery")
    for name in ("a.eml", "in/b 100%20#é.eml", "in/deep/empty.eml", "in/note.txt", "_hidden/c.eml", "in/.d.eml", "k=1/_x=2/e.eml"):
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(b"" if "empty" in name else message(1))
    write_archive(folder, "z.zip", {"1.eml": message(2)})
    known = canonical_rows(archive_paths(spark, folder).collect())
    assert len(known) == 6 and canonical_rows(listed_files(spark, folder).collect()) == known

    def on_the_driver(*_):
        raise AssertionError("all files were listed on the driver")

    monkeypatch.setattr("mailframe.sources.archives.read_binary_files", on_the_driver)
    monkeypatch.setattr("mailframe.plans.jobs.read_binary_files", on_the_driver)
    stats = jobs.ingest_folder_job(spark, folder, f"{scratch_dir}/out")
    assert stats == {"success_count": 4, "failure_count": 1}
    assert spark.read.parquet(jobs.files_path_for(f"{scratch_dir}/out")).count() == 6
