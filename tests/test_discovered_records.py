"""Conversion of fields not known in advance and recovery of damaged documents; all documents are made up."""

import xml.etree.ElementTree as ET
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.operators.align import flatten_structs
from quayside.plans.discovered_records import convert_discovered, recover_exposures, xml_convert_discovered, xml_malformed_recovery
from quayside.plans.exposures import flatten_exposures
from quayside.session import fresh_table_name, read_table
from quayside.sources.xml_docs import exposure_elements, parse_documents

DOC = """<root><ValueDate> 20240105 </ValueDate><ArrayOfExposures>
<Exposure id="1"><Amount ccy="EUR">5</Amount><Tag>a</Tag><Tag>b &amp; c</Tag><Party><Id>7</Id><Address><City>Bonn</City></Address></Party><New/></Exposure>
<Exposure id="2" Flag=" "><Amount>6</Amount><Party kind="x&gt;"/><New><Deep><Er v="1"/></Deep></New></Exposure>
</ArrayOfExposures><ArrayOfLimits><Limit><Id>3</Id></Limit></ArrayOfLimits></root>"""


def documents(spark, *contents):
    return spark.createDataFrame([(f"f{i}", c) for i, c in enumerate(contents)], "file_name string, content string")


def test_every_field_gets_a_column(spark):
    table = fresh_table_name("found")
    report = convert_discovered(documents(spark, DOC, "<root/>", "<root><ValueDate>1</ValueDate>", None), table)
    rows = {r._id: r for r in spark.table(f"{table}_exposure").collect()}
    assert set(spark.table(f"{table}_exposure").columns) == {
        "_id", "_Flag", "Amount__VALUE", "Amount__ccy", "Tag", "Party_Id", "Party_Address", "Party__kind", "New_Deep", "value_date"
    }
    assert rows["1"].Tag == ["a", "b & c"] and rows["1"].Party_Address == "<Address><City>Bonn</City></Address>"
    assert (rows["1"].Amount__VALUE, rows["1"].Amount__ccy, rows["2"].Amount__VALUE, rows["2"].Amount__ccy) == ("5", "EUR", "6", None)
    assert rows["2"].Party__kind == "x>" and rows["2"].New_Deep == '<Deep><Er v="1"></Er></Deep>'
    assert [tuple(r) for r in spark.table(f"{table}_limit").collect()] == [("3", 20240105)]
    assert sorted(map(tuple, spark.table(f"{table}_rejected").collect())) == [("f1", "no_value_date"), ("f2", "malformed"), ("f3", "malformed")]
    filled = {(r.entity, r.column_name): r.n_filled for r in report.collect()}
    once = ["Amount__ccy", "Tag", "Party_Id", "Party_Address", "Party__kind", "New_Deep"]
    assert filled == {("exposure", "_id"): 2, ("exposure", "Amount__VALUE"): 2, ("limit", "Id"): 1} | {("exposure", c): 1 for c in once}


def test_fields_that_share_a_name_are_an_error(spark):
    clash = "<root><ValueDate>1</ValueDate><Limit><A_b>1</A_b><A><b>2</b></A></Limit></root>"
    with pytest.raises(ValueError, match="A_b"):
        convert_discovered(documents(spark, clash), fresh_table_name("clash"))


def filled_fields(record, repeated, structured):
    """Columns that a record fills, by a separate reading of the rules."""
    text = lambda e: bool((e.text or "").strip() or any((c.tail or "").strip() for c in e))
    deep = lambda e: any((x.text or "").strip() or (x.tail or "").strip() and x is not e or any(v.strip() for v in x.attrib.values()) for x in e.iter())
    out = {f"_{a}" for a, v in record.attrib.items() if v.strip()}
    for c in record:
        if c.tag in structured and c.tag not in repeated:
            out |= {f"{c.tag}__{a}" for a, v in c.attrib.items() if v.strip()} | {f"{c.tag}_{x.tag}" for x in c if deep(x)}
            out |= {f"{c.tag}__VALUE"} if text(c) else set()
        elif deep(c):
            out.add(c.tag)
    return out


def test_fill_counts_equal_another_parser(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        records = []
        for r in read_table(spark, folder, "xml_docs").collect():
            try:
                root = ET.fromstring(r.content)
            except ET.ParseError:
                continue
            date = (root.findtext("ValueDate") or "").strip()
            if date:
                records += [(e.tag.lower(), int(date), e) for e in root.iter() if e.tag in ("Exposure", "Limit")]
        expected = Counter()
        for entity in ("exposure", "limit"):
            own = [e for kind, _, e in records if kind == entity]
            structured = {c.tag for e in own for c in e if c.attrib or len(c)}
            repeated = {tag for e in own for tag, n in Counter(c.tag for c in e).items() if n > 1}
            for kind, date, e in records:
                if kind == entity:
                    expected.update((entity, date, column) for column in filled_fields(e, repeated, structured))
        got = {(r.entity, r.value_date, r.column_name): r.n_filled for r in xml_convert_discovered(spark, folder).collect()}
        assert got == dict(expected) and got


def test_recovery_stops_at_the_first_error(spark):
    head = "<root><ValueDate>20240105</ValueDate><ArrayOfExposures>"
    one = '<Exposure id="{}"><Amount ccy="EUR"> 5 </Amount><Party><Id>7</Id><Name>A &amp; B</Name></Party></Exposure>'
    broken = [
        head + one.format(1) + one.format(2) + one.format(3)[:-3],
        head + one.format(4) + "<Exposure></Exp>" + one.format(5),
        "<root><ArrayOfExposures>" + one.format(6) + "&nothing;" + "</ArrayOfExposures></root>",
        head + one.format(7) + "</ArrayOfExposures></root>",
        head[:20],
    ]
    rows = recover_exposures(documents(spark, *broken)).collect()
    assert sorted((r.file_name, r.value_date, r._id) for r in rows if r.value_date) == [("f0", 20240105, 1), ("f0", 20240105, 2), ("f1", 20240105, 4)]
    assert [(r.file_name, r._id) for r in rows if not r.value_date] == [("f2", 6)]
    assert {(r.Amount__VALUE, r.Amount__ccy, r.Party_Id, r.Party_Name, r.Tag) for r in rows} == {(5.0, "EUR", 7, "A & B", None)}


def test_recovered_rows_equal_those_of_the_whole_document(spark, sf_dir, tmp_path):
    # Documents are cut off at half their length for the test.
    docs = read_table(spark, sf_dir, "xml_docs").select("file_name", "content")
    docs.withColumn("content", F.expr("left(content, length(content) div 2)")).write.parquet(f"{tmp_path}/xml_docs.parquet")
    complete = {r.file_name: r.content[: len(r.content) // 2].count("</Exposure>") for r in docs.collect()}
    recovered = xml_malformed_recovery(spark, str(tmp_path))
    whole = exposure_elements(parse_documents(docs)).select("file_name", "pos", "value_date", "e.*")
    expected = [r for r in flatten_structs(whole).select("pos", *recovered.columns).collect() if r.pos < complete[r.file_name]]
    assert sorted(map(tuple, recovered.collect()), key=repr) == sorted((tuple(r)[1:] for r in expected), key=repr) != []
    assert flatten_exposures(spark, str(tmp_path)).count() == 0
    assert xml_malformed_recovery(spark, sf_dir).count() == 0
