"""Records of XML documents whose fields are not known in advance.

Schema inference by an XML reader merges what it can't tell apart, and a declared schema drops what it
doesn't name.  Here each document is parsed once, where it lies, and each record keeps every element and
attribute under its own path, so the fields can be found afterwards by an aggregate over all records.
The functions sent to the executors are self-contained: these need no copy of this package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.sources.xml_docs import spread

_DOCUMENT = "file_name string, well_formed boolean, value_date string, entity string"


def _parser(tags: Mapping[str, str]) -> Callable:
    """Function that parses a document into (well_formed, value_date, records).

    ``tags`` maps the names of record elements to entities.  A record is (entity, node) and a node (name,
    attributes, content), with texts and nodes as content.  Of a malformed document, the records and the
    date that are complete before the first error are returned.
    """
    tags = dict(tags)

    def parse(content: str):
        from xml.parsers import expat

        records, open_nodes, path, date = [], [], [], []

        def start(name, attributes):
            path.append(name)
            if open_nodes or name in tags:
                node = (name, attributes, [])
                if open_nodes:
                    open_nodes[-1][2].append(node)
                open_nodes.append(node)

        def text(data):
            if open_nodes:
                open_nodes[-1][2].append(data)
            elif len(path) == 2 and path[1] == "ValueDate" and not (date and date[-1] is None):
                date.append(data)

        def end(name):
            if len(path) == 2 and name == "ValueDate":
                date.append(None)
            path.pop()
            if open_nodes:
                node = open_nodes.pop()
                if not open_nodes:
                    records.append((tags[name], node))

        reader = expat.ParserCreate("utf-8")
        reader.StartElementHandler, reader.EndElementHandler, reader.CharacterDataHandler = start, end, text
        try:
            reader.Parse((content or "").encode("utf-8", "replace"), True)
            well_formed = True
        except expat.ExpatError:
            well_formed = False
        complete = date and date[-1] is None
        return well_formed, "".join(date[:-1]).strip() if complete else None, records

    return parse


def _writer() -> Callable:
    """Function that writes a node as XML."""

    def write(node) -> str:
        from xml.sax.saxutils import escape, quoteattr

        out, waiting = [], [node]
        while waiting:
            part = waiting.pop()
            if isinstance(part, bytes):
                out.append(part.decode())
            elif isinstance(part, str):
                out.append(escape(part))
            else:
                name, attributes, content = part
                out.append("<" + name + "".join(f" {a}={quoteattr(v)}" for a, v in attributes.items()) + ">")
                waiting += [f"</{name}>".encode(), *reversed(content)]
        return "".join(out)

    return write


def record_fields(docs: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """All fields of all records in ``docs`` (file_name, content), one row per record.

    Returns file_name, well_formed, value_date (text), entity, and
    ``values``: map from a field's path to its values.  Paths are ``/_a`` for an attribute of the record,
    ``c`` for a child, and for the parts of a child that occurs once ``c/_a``, ``c/x`` and ``c/_VALUE`` (its own
    text).  An element without attributes and children has its trimmed text as value, any other its XML;
    ``filled``: the paths that hold a text or attribute value that isn't blank, at any depth;
    ``structured``: the children with attributes or children of their own;
    ``repeated``: the paths with several values.
    A document without records has one row with a null entity.
    """
    parse, write = _parser(tags), _writer()

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def plain(node):
            return not node[1] and all(isinstance(x, str) for x in node[2])

        def own_text(node):
            return "".join(x for x in node[2] if isinstance(x, str)).strip()

        def is_filled(node):
            waiting = [node]
            while waiting:
                own = waiting.pop()
                if own_text(own) or any(v.strip() for v in own[1].values()):
                    return True
                waiting += [x for x in own[2] if not isinstance(x, str)]
            return False

        def describe(record):
            values, filled, structured = {}, set(), set()

            def add(path, value, has_text):
                values.setdefault(path, []).append(value)
                if has_text:
                    filled.add(path)

            def add_parts(node, prefix, own_path):
                for a, v in node[1].items():
                    add(f"{prefix}_{a}", v, bool(v.strip()))
                if own_text(node):
                    add(own_path, own_text(node), True)
                return [x for x in node[2] if not isinstance(x, str)]

            children = add_parts(record, "/", "/_VALUE")
            names = [c[0] for c in children]
            for child in children:
                name = child[0]
                add(name, own_text(child) if plain(child) else write(child), is_filled(child))
                if not plain(child):
                    structured.add(name)
                if names.count(name) == 1:
                    for part in add_parts(child, f"{name}/", f"{name}/_VALUE"):
                        add(f"{name}/{part[0]}", own_text(part) if plain(part) else write(part), is_filled(part))
            return list(values.items()), sorted(filled), sorted(structured), [p for p, v in values.items() if len(v) > 1]

        kinds = [pa.string(), pa.bool_(), pa.string(), pa.string(), pa.map_(pa.string(), pa.list_(pa.string())), *[pa.list_(pa.string())] * 3]
        names = ["file_name", "well_formed", "value_date", "entity", "values", "filled", "structured", "repeated"]
        for batch in batches:
            for file_name, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                well_formed, date, records = parse(content)
                rows = [(file_name, well_formed, date, entity, *describe(node)) for entity, node in records]
                rows = rows or [(file_name, well_formed, date, None, [], [], [], [])]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    fields = "values map<string, array<string>>, filled array<string>, structured array<string>, repeated array<string>"
    return spread(docs.select("file_name", "content")).mapInArrow(run, f"{_DOCUMENT}, {fields}")


def complete_records(docs: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """The XML of every record that is complete before its document's first error, if it has any.

    Returns file_name, well_formed, value_date (text, null unless complete there), entity and xml.
    """
    parse, write = _parser(tags), _writer()

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        names = ["file_name", "well_formed", "value_date", "entity", "xml"]
        kinds = [pa.string(), pa.bool_(), pa.string(), pa.string(), pa.string()]
        for batch in batches:
            for file_name, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                well_formed, date, records = parse(content)
                rows = [(file_name, well_formed, date, entity, write(node)) for entity, node in records]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return spread(docs.select("file_name", "content")).mapInArrow(run, f"{_DOCUMENT}, xml string").where(F.col("xml").isNotNull())
