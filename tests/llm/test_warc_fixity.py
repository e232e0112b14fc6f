import os

import pytest

from headway.llm import warc_fixity
from headway.llm.warc_fixity import audit_replicas, build_trees, read_records

# The damage in this file is made up.


def record(n, body):
    return f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:{n}>\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def write(folder, files):
    for name, records in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(b"".join(records))


def replicas(scratch, files, damaged):
    write(f"{scratch}/one", files)
    write(f"{scratch}/two", damaged)
    return {"one": f"{scratch}/one", "two": f"{scratch}/two"}


def test_audit_finds_exactly_the_damage(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc_fixity, "RANGE", 256)
    files = {f"d{n % 3}/{n}.warc": [record(i, b"\xff\x00page %d %d\n" % (n, i) * (i % 7)) for i in range(80)] for n in range(20)}
    start = lambda name, i: sum(map(len, files[name][:i]))
    damaged = {name: list(records) for name, records in files.items()}
    damaged["d1/4.warc"][33] = damaged["d1/4.warc"][33].replace(b"page", b"pagf")
    damaged["d0/9.warc"] = damaged["d0/9.warc"][:79]
    del damaged["d2/5.warc"]
    folders = replicas(scratch, files, damaged)
    found = {(r.file, r.start, r.status) for r in audit_replicas(read_records(spark, folders), folders).collect()}
    missing = {("d2/5.warc", start("d2/5.warc", i), "missing") for i in range(80)}
    assert found == {("d1/4.warc", start("d1/4.warc", 33), "changed"), ("d0/9.warc", start("d0/9.warc", 79), "missing")} | missing


@pytest.mark.parametrize("version", [b"WARC/1.0", b"WARC/1.1"])
@pytest.mark.parametrize(
    "change, status",
    [
        (lambda r: r.replace(b"page", b"pagf"), "changed"),  # a byte is damaged
        (lambda r: r.replace(b"page", b"page!"), "changed"),  # the record grows, and all behind it move
        (lambda r: r[:-9] + r[-4:], "changed"),
        (lambda r: b"", "missing"),
    ],
)
def test_one_damaged_record_is_reported_alone(spark, scratch, monkeypatch, version, change, status):
    monkeypatch.setattr(warc_fixity, "RANGE", 1024)
    records = [record(i % 70, b"page %d" % (i % 70) * 9).replace(b"WARC/1.0", version) for i in range(100)]  # some are there twice
    damaged = [change(r) if i == 41 else r for i, r in enumerate(records)]
    folders = replicas(scratch, {"a.warc": records, "b.warc": records}, {"a.warc": records, "b.warc": damaged})
    (found,) = audit_replicas(read_records(spark, folders), folders).collect()
    assert (found.file, found.start, found.status) == ("b.warc", sum(map(len, records[:41])), status)
    assert set(found.copies) == ({"one", "two"} if status == "changed" else {"one"})


def test_empty_replicas_are_equal(spark, scratch):
    folders = replicas(scratch, {"a.warc": []}, {"a.warc": []})
    assert audit_replicas(read_records(spark, folders), folders).count() == 0


def test_equal_replicas_have_equal_roots(spark, scratch):
    files = {"a.warc": [record(i, b"x" * 5000) for i in range(60)]}
    folders = replicas(scratch, files, files)
    records = read_records(spark, folders)
    roots = build_trees(records)[-1].collect()
    assert len(roots) == 2 and len({r.sha256 for r in roots}) == 1
    assert audit_replicas(records, folders).count() == 0


def test_a_replica_without_any_record_lacks_them_all(spark, scratch):
    files = {"a.warc": [record(i, b"page") for i in range(5)], "b/c.warc": [record(9, b"page")]}
    folders = replicas(scratch, files, {})
    os.makedirs(folders["two"])
    found = audit_replicas(read_records(spark, folders), folders).collect()
    assert len(found) == 6 and all(r.status == "missing" and set(r.copies) == {"one"} for r in found)


def test_files_split_over_tasks_give_the_same_records(spark, scratch):
    files = {"a.warc": [record(i, b"%d" % i * (i % 900)) for i in range(300)]}
    folders = replicas(scratch, files, {"a.warc": []})
    whole = {tuple(r) for r in read_records(spark, folders).collect()}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        split = {tuple(r) for r in read_records(spark, folders).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert split == whole and len(whole) == 300
    assert {r[2] for r in whole} == {sum(map(len, files["a.warc"][:i])) for i in range(300)}
