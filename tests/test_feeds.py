"""Fixed-width files, framing, XML documents: hand-written inputs and brute-force checks."""

import os
import tempfile
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

from quayside.operators.align import flatten_structs
from quayside.operators.framing import header_trailer_trim, load_audit
from quayside.sources.fixed_width import fixed_width_scan, read_feed_files
from quayside.sources.xml_docs import exposure_scan, header_scan, limit_scan

SMALL_LAYOUT = [("id", 1, 3), ("note", 4, 8), ("flag", 9, 9)]
SMALL_FILE = "HEAD\n001a,b  Y\n002café N\n003x\nTAIL\n"


def _write(folder, name, text, encoding="utf-8"):
    with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_fixed_width_offsets_and_short_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "a.txt", SMALL_FILE)
    _write(folder, "b.txt", SMALL_FILE.replace("\n", "\r\n"))
    lines = read_feed_files(spark, folder)
    records = header_trailer_trim(lines)
    inclusive = fixed_width_scan(records, SMALL_LAYOUT, keep=("file_name", "line_no"))
    got = sorted(tuple(r) for r in inclusive.collect())
    expected = [("001", "a,b  ", "Y"), ("002", "café ", "N"), ("003", "x", "")]
    assert got == sorted([(f, n, *e) for f in ("a.txt", "b.txt") for n, e in zip((2, 3, 4), expected)])
    half_open = fixed_width_scan(records.where("file_name = 'a.txt'"), SMALL_LAYOUT, offsets="half_open", keep=("line_no",))
    assert [tuple(r)[1:] for r in half_open.orderBy("line_no").collect()] == [
        ("01", ",b  ", ""), ("02", "afé ", ""), ("03", "", "")
    ]


def test_feed_files_in_another_encoding(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "a.txt", "HEAD\nMüller & Señor\n", encoding="latin-1")
    lines = read_feed_files(spark, folder, encoding="ISO-8859-1").orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in lines] == [(1, "HEAD"), (2, "Müller & Señor")]


def test_framing_of_tiny_files_and_audit(spark):
    rows = [("one", 1, "HDR only"), ("two", 1, "HDR x"), ("two", 2, "TRL000000000"),
            ("three", 1, "HDR y\r"), ("three", 2, "rec a" + " " * 313 + "20240102"), ("three", 3, "rec a" + " " * 313 + "20240102"),
            ("three", 4, "TRL000000002\r"), ("four", 1, "HDR z"), ("four", 2, "r1"), ("four", 3, "r2 no trailer")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    kept = sorted((r.file_name, r.line_no) for r in header_trailer_trim(lines).collect())
    assert kept == [("four", 2), ("three", 2), ("three", 3)]
    audit = {r.file_name: r for r in load_audit(lines).collect()}
    assert audit["one"].record_count == 0 and audit["one"].first_partition is None
    assert audit["two"].trailer_count == 0 and audit["two"].trailer_ok
    assert audit["three"].header == "HDR y" and audit["three"].record_count == 2
    assert audit["three"].first_partition == "20240102" and audit["three"].trailer_ok
    assert audit["four"].trailer_count is None and audit["four"].trailer_ok is False
    assert audit["four"].first_partition == ""


# A made-up document with the shapes the feed uses: attributes, an escaped name, repeated tags.
DOC = """<root>
  <ValueDate>20240131</ValueDate>
  <ArrayOfExposures>
    <Exposure id="1">
      <Amount ccy="EUR">12.5</Amount>
      <Party><Name>A &amp; B</Name><Address><City>Lyon</City></Address></Party>
      <Tag>x</Tag><Tag>y</Tag>
    </Exposure>
    <Exposure id="002"><Amount ccy="USD"> 7.0 </Amount></Exposure>
  </ArrayOfExposures>
  <ArrayOfLimits>
    <Limit><Id>9</Id><Cap ccy="EUR"><Soft>80</Soft><Hard>100</Hard></Cap></Limit>
  </ArrayOfLimits>
</root>"""


def test_xml_document_shapes(spark):
    docs = spark.createDataFrame(
        [("a.xml", DOC), ("bad.xml", DOC[:120]), ("nodate.xml", "<root><Desk>X</Desk></root>")],
        "file_name string, content string",
    )
    head = {r.file_name: (r.value_date, r.well_formed) for r in header_scan(docs).collect()}
    assert head == {"a.xml": (20240131, True), "bad.xml": (None, False), "nodate.xml": (None, True)}
    ex = exposure_scan(docs)
    got = sorted(ex.collect(), key=lambda r: r._id)
    assert [r._id for r in got] == [1, 2]
    assert got[0].Party.Name == "A & B" and got[0].Tag == ["x", "y"] and got[0].Amount._VALUE == 12.5
    assert got[1].Party is None and got[1].Amount._VALUE == 7.0 and got[1].Tag is None
    flat = flatten_structs(ex)
    assert flat.columns == ["file_name", "_id", "Maturity", "Product", "Tag", "Amount__VALUE", "Amount__ccy",
                            "Party_Address", "Party_Id", "Party_Name"]
    lim = limit_scan(docs).collect()
    assert [(r.Id, r.ParentId, r.Cap.Hard, r.Cap.Soft, r.Cap._ccy) for r in lim] == [(9, None, 100.0, 80.0, "EUR")]


def _text(el, path):
    x = el.find(path)
    return None if x is None or x.text is None else x.text.strip()


def test_xml_scans_match_an_independent_parser(spark, sf_dir):
    path = os.path.join(sf_dir, "xml_docs.parquet")
    expected_exp, expected_lim = [], []
    for row in pq.read_table(path).to_pylist():
        try:
            root = ET.fromstring(row["content"])
        except ET.ParseError:
            continue
        for e in root.iter("Exposure"):
            amount = _text(e, "Amount")
            expected_exp.append((row["file_name"], int(e.get("id")), float(amount) if amount else None,
                                 _text(e, "Party/Name"), tuple(t.text.strip() for t in e.findall("Tag")) or None))
        for lim in root.iter("Limit"):
            parent = _text(lim, "ParentId")
            expected_lim.append((row["file_name"], int(_text(lim, "Id")), int(parent) if parent else None))
    docs = spark.read.parquet(path)
    got_exp = [(r.file_name, r._id, r.Amount._VALUE if r.Amount else None, r.Party.Name if r.Party else None,
                tuple(r.Tag) if r.Tag else None) for r in exposure_scan(docs).collect()]
    assert sorted(got_exp, key=repr) == sorted(expected_exp, key=repr)
    got_lim = [(r.file_name, r.Id, r.ParentId) for r in limit_scan(docs).collect()]
    assert sorted(got_lim, key=repr) == sorted(expected_lim, key=repr)


def test_flatten_refuses_colliding_names(spark):
    df = spark.createDataFrame([(1, (2,))], "a_b long, a struct<b: long>")
    try:
        flatten_structs(df)
    except ValueError as e:
        assert "a_b" in str(e)
    else:
        raise AssertionError("collision not detected")


def test_xml_files_with_inferred_schema(spark):
    from quayside.sources.xml_docs import xml_record_scan

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "doc.xml", DOC)
    exposures = xml_record_scan(spark, folder, "Exposure")
    assert exposures.columns == ["file_name", "Amount", "Party", "Tag", "_id"]
    flat = flatten_structs(exposures)
    assert flat.columns == ["file_name", "Tag", "_id", "Amount__VALUE", "Amount__ccy", "Party_Address", "Party_Name"]
    assert sorted(r._id for r in flat.collect()) == [1, 2]
    limits = flatten_structs(xml_record_scan(spark, folder, "Limit"))
    assert [(r.Id, r.Cap_Hard, r.Cap_Soft, r.Cap__ccy) for r in limits.collect()] == [(9, 100, 80, "EUR")]


def test_folder_ingest_with_own_layout_and_partition(spark):
    from quayside.plans.credit_events import ingest_feed_folder
    from quayside.session import fresh_table_name

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "a.txt", "HEAD\n001a,b  Y\n002café N\nTAIL\n")
    _write(folder, "b.txt", "HEAD\r\n003xyz  Y\r\nTAIL\r\n")
    table = fresh_table_name("small_feed")
    audit = ingest_feed_folder(spark, folder, table, SMALL_LAYOUT, partition="flag")
    assert spark.table(table).columns == ["id", "note", "flag"]
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [
        ("001", "a,b  ", "Y"), ("002", "café ", "N"), ("003", "xyz  ", "Y")
    ]
    got = {r.file_name: (r.record_count, r.first_partition) for r in audit.collect()}
    assert got == {"a.txt": (2, "Y"), "b.txt": (1, "Y")}


def test_unknown_conversion_target_is_refused(spark):
    from quayside.plans.exposures import convert_documents

    docs = spark.createDataFrame([("a.xml", DOC)], "file_name string, content string")
    try:
        convert_documents(docs, "parquet", "/nowhere")
    except ValueError as e:
        assert "unknown target" in str(e)
    else:
        raise AssertionError("unknown target accepted")


def test_files_in_different_encodings(spark, tmp_path):
    # The next-line character counts as a line break in some readers; it must stay inside its line.
    texts = {"a.txt": ("café\x85x\r\nö\n", "ISO-8859-1"), "b.txt": ("café\x85x\n€ ö", "UTF-8"), "c.txt": ("", "ISO-8859-1")}
    for name, (text, encoding) in texts.items():
        (tmp_path / name).write_bytes(text.encode(encoding))
    encodings = spark.createDataFrame([("a.txt", "ISO-8859-1"), ("c.txt", "ISO-8859-1")], "file_name string, encoding string")
    got = sorted(map(tuple, read_feed_files(spark, str(tmp_path), encodings=encodings).collect()))
    assert got == [("a.txt", 1, "café\x85x\r"), ("a.txt", 2, "ö"), ("b.txt", 1, "café\x85x"), ("b.txt", 2, "€ ö")]
