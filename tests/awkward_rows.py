"""Rows on the edges of the jobs' rules. All of them, the corrupted text included, are made up for the tests."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

FIRST_ID = 7_000_000_000_000
NOON = datetime(2025, 6, 24, 12)


def write_snapshot(source, target):
    """Copy the tables from ``source`` to ``target`` with the edge-case rows appended, and return ``target``."""
    edge_case_rows = {
        "sbom_files": sbom_files(),
        "sbom_documents": sbom_documents(),
        "tbl_biblioteca": libraries(),
        "tbl_repositorio": [{"repositorio_id": FIRST_ID, "nome_repositorio": "edge"}],
        "tbl_gerenciador_biblioteca": [],
        "tbl_licenca": [],
        "tbl_conformidade_open_source": facts(),
        "call_details": call_details(),
        "call_lines": call_lines(),
        "metrics_files": [],
        "employees": employees(),
        "departments": [{"dept_id": 777}, {"dept_id": -(2**63)}],
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(source / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target / f"{name}.parquet",
        )
    return str(target)


def entry(name, version="1.0.0", license_text="Opal-1.0"):
    return {"name": name, "versionInfo": version, "licenseConcluded": license_text}


EDGE_CASE_ENTRIES = [
    None,
    entry(None),
    entry("edge-org/edge"),
    entry("", None, None),
    entry("no-colon", "", ""),
    entry("webpkg:", "v1", " NOASSERTION "),
    entry(":headless", "1.02.3", "(recip-2.0 OR Isle)AND(NetRecip-3.0 Recip-2.0)"),
    entry("a:b:c", "1.2.3.4", "Recip-2.0-or-later"),
    entry("webpkg:\U0001f600", "1.10", "Étude"),
    entry("webpkg:\U0001f600", "1.9.999999999", "étude"),
    entry("webpkg:\U0001f600", "1.10", "noassertion"),
    entry("webpkg:～", "1.0.0\n"),
    entry("webpkg:EDGE-lib", None),
    entry("webpkg:edge-li\U0001f600", None, "Isle"),
    entry("webpkg:edge-li\U0001f600", None, "Fern-2.0"),
    entry("webpkg:egde-lib"),
    entry("webpkg:edge-libs"),
    entry("webpkg:dge-lib"),
]


def sbom_files():
    document = json.dumps(
        {"name": "edge-org/edge", "packages": EDGE_CASE_ENTRIES}, indent=1
    )
    minimal_doc = json.dumps(
        {"name": "slashless", "packages": [{"name": "pyshelf:only-a-name"}]}
    )
    text_by_path = {
        "data/edge.json": document,
        "data/_hidden.json": f"\r\n\t{document} \n",
        "data/.dot/a b+c%41:é#?[1].json.gz": minimal_doc,
        "data/day=1/mixed.json": f'[1, null, "{{}}", [{minimal_doc}], {minimal_doc}, {{"packages": [null]}}]',
        "data/folder.json/inner.json": minimal_doc,
        "data/with space+%.json": minimal_doc,
        "data/trailing.json": f"{minimal_doc} and more",
        "data/twice.json": f"{minimal_doc}{minimal_doc}",
        "data/listed.json": f"{minimal_doc},{minimal_doc}",
        "data/closed.json": f"{minimal_doc}]",
        "data/quotes.json": "{'name': 'a/b', 'packages': [{'name': 'x:y'}]}",
        "data/nan.json": '{"name": "a/b", "size": NaN, "packages": [{"name": "x:y"}]}',
        "data/cased.json": '{"Name": "a/b", "packages": [{"name": "x:y"}]}',
        "data/no-packages.json": '{"name": "a/b", "packages": null}',
        "data/scalar.json": "null",
        "data/only/empty files/here.json": "",
        "data/_empty.json": "",
        "data/feed.json": "\f",
    }
    return [
        {"file_path": path, "landed_at": NOON, "file_text": text}
        for path, text in text_by_path.items()
    ]


def sbom_documents():
    def make_deps(*repositories):
        return [entry(f"inhouse:{repository}") for repository in repositories]

    common_packages = [entry(f"webpkg:common-{i}") for i in range(10)]
    documents = [
        (
            "edge-org/edge",
            [entry("x:y", None), entry("x:z", ""), entry("x:w"), entry("x:w", "2")],
        ),
        (
            "edge-org/edge",
            [
                entry("x:y", ""),
                entry("x:z", ""),
                entry("x:w", "2"),
                entry("with space:q", "1 2"),
            ],
        ),
        ("edge-org/edge", None),
        ("edge-org/edge", EDGE_CASE_ENTRIES),
        ("other-org/edge/sub", make_deps("loop-a")),
        ("edge-org/emptied", common_packages),
        ("edge-org/emptied", []),
        ("edge-org/", make_deps("edge", "")),
        ("slashless", make_deps("edge")),
        (None, common_packages),
        ("edge-org/loop-a", make_deps("loop-b", "loop-a")),
        ("edge-org/loop-b", make_deps("loop-c", "chain-0")),
        ("edge-org/loop-c", make_deps("loop-a", "nowhere")),
        *[(f"edge-org/chain-{i}", make_deps(f"chain-{i + 1}")) for i in range(20)],
        ("edge-org/chain-20", [entry("edge-org/chain-20", license_text="RECIP-3.0")]),
        *[
            (f"edge-org/fork-{i}", common_packages[:size])
            for i, size in enumerate([10, 10, 10, 9, 8, 7, 5, 4])
        ],
    ]
    # The exports tie on created_at and arrive out of order.
    exports = [
        {
            "export_id": FIRST_ID + i,
            "name": name,
            "created_at": datetime(2025, 1, 5),
            "landed_at": NOON - timedelta(days=25 * (i % 7)),
            "packages": packages,
        }
        for i, (name, packages) in enumerate(documents)
    ]
    return exports + exports[:4]


def libraries():
    names = ["edge-lib", "edge-lib", "Edge-Lib", "x", "\U0001f601"]
    return [
        {"biblioteca_id": FIRST_ID + i, "nome_biblioteca": name}
        for i, name in enumerate(names)
    ]


def facts():
    rows = [
        (FIRST_ID, 1, FIRST_ID + 1, None, "20240701"),
        (FIRST_ID, 1, FIRST_ID + 1, None, "20240701"),
        (FIRST_ID, None, None, "no-colon", "20240708"),
        (FIRST_ID, 2, FIRST_ID + 1, None, "20240715"),
        (FIRST_ID, 1, FIRST_ID + 1, "", "20240715"),
        (FIRST_ID, None, None, "x:y", "20240230"),
        (None, 1, FIRST_ID + 1, "1", "2024/07 'x'=%41"),
        (None, None, None, None, "2024/07 'x'=%41"),
        *[(FIRST_ID, 1, FIRST_ID + 1, "1", "")] * 2,
    ]
    columns = (
        "repositorio_id",
        "gerenciador_id",
        "biblioteca_id",
        "versao_biblioteca",
        "anomesdia",
    )
    return [dict(zip(columns, row)) for row in rows]


def call_details():
    def to_ts(seconds):
        return None if seconds is None else NOON + timedelta(seconds=seconds)

    spans = [
        (0, 10),
        (0, 10),
        (10, 20.000001),
        (5, 5),
        (30, 25),
        (40, None),
        (None, 50),
        (60, 70),
        (61, 62),
    ]
    readings = [
        (10, "tEdge", 2**53 + 1),
        (0, "tEdge", -5),
        (45, "tEdge", None),
        (None, "tEdge", 1),
        (65, None, 1),
    ]
    session = {
        "segments": [
            None,
            *[
                {"segment_start": to_ts(start), "segment_end": to_ts(end)}
                for start, end in spans
            ],
        ],
        "metrics": [
            None,
            *[
                {"emit_date": to_ts(sec), "name": name, "value": value}
                for sec, name, value in readings
            ],
        ],
        "media_endpoint_stats": [
            None,
            {"codecs": [None, "audio/edge", "audio/edge"], "invalid_packets": -3},
        ],
    }
    full_record = {
        "conversation_id": "edge",
        "fetched_at": NOON,
        "conversation_start": to_ts(0),
        "conversation_end": to_ts(0.5),
        "division_ids": [None, "", ""],
        "media_stats_min_conversation_mos": float("nan"),
        "participants": [
            None,
            {"user_id": ""},
            {"user_id": "edge-agent", "sessions": [None, session]},
        ],
        "routing": {"queue": None},
        "tags": [("none", None), ("holes", [None, "", "a=b"])],
    }
    custom_data = [
        ' \n{"ticket": 1.0, "opened": "2025-06-24 12:00:00", "topics": ["a", null, "a"], "Ticket": 2}\t',
        '{"ticket": "7", "opened": "2025-02-30T00:00:00Z", "customer": {"tier": 1, "verified": "true"}}',
        '{"topics": ["a", 1, {"b": 2}], "origin": {"app": "not text"}, "customer": []}',
        json.dumps(
            {
                "topics": "a",
                "origin": ' {"app": "x", "score": 3} ',
                "opened": "2025-06-24T12:00:00.5-03:30",
            }
        ),
        json.dumps({"origin": '{"app": "x"} trailing'}),
        '{"ticket": 1} trailing',
        '[{"ticket": 1}]',
        "",
        None,
    ]
    return [
        full_record,
        full_record,
        {
            "conversation_id": "edge",
            "fetched_at": datetime(2025, 5, 1),
            "menu_paths": [None, [], [None, "1"]],
        },
        *[
            {
                "conversation_id": f"edge-{i}",
                "fetched_at": NOON,
                "attributes": [("custom_data", raw), ("campaign", "")],
            }
            for i, raw in enumerate(custom_data)
        ],
    ]


def call_lines():
    timestamps = [
        "2025-06-24 23:59:59.999999-03:00",
        "2025-06-24T00:10:00+05:30",
        "2024-02-29 12:00:00",
        "2025-02-29 12:00:00",
        "2025-06-24 24:00:00",
        "2025-06-24 12:00:60",
        "0000-01-01 00:00:00",
        "2025-06-24 12:00:00.1234567Z",
        "2025-06-24 12:00:00+18:00",
        "2025-06-24 12:00:00+18:01",
        "2025-06-24 12:00:00 UTC",
        "2025-06-24 12:00:00\n",
        "1969-12-31 23:59:59.5",
        "0001-01-02 00:00:00",
    ]
    metrics = [
        {"name": "tEdge", "value": 1, "emit_date": timestamp}
        for timestamp in timestamps
    ]
    metrics += [None, 3, {}, {"name": 1, "value": "1", "unit": []}]
    metrics += [{"name": "tEdge", "value": 1.0, "emit_date": timestamps[0]}]
    sessions = [None, "text", {"metrics": {"name": "no array"}}, {"metrics": metrics}]
    nested = {"leaf": 1}
    for _ in range(40):
        nested = {"n": nested}
    documents = [
        {},
        {"data": {"conversation_id": "no array"}},
        {
            "data": [
                None,
                1,
                [],
                {},
                {
                    "Priority": 1,
                    "priority": None,
                    "É": "upper",
                    "é": "lower",
                    "": "unnamed",
                },
            ]
        },
        {
            "data": [
                {
                    "priority": 1.0,
                    "recorded": "true",
                    "conversation_id": 7,
                    "division_ids": ["a", 1],
                }
            ]
        },
        {
            "data": [
                {
                    "priority": -(2**63),
                    "division_ids": ["a", None],
                    "_batch": "x",
                    "${env:HOME}": 1,
                    "a`.b": 1,
                }
            ]
        },
        {
            "data": [
                {
                    "conversation_id": "edge",
                    "participants": [7, {"user_id": 7, "sessions": sessions}],
                }
            ]
        },
        {
            "times": timestamps,
            "a.b": 1,
            "a": {"b": 2},
            "A_B": 3,
            "back\\": {"[json]": 1},
            "new\nline": 1,
            "_": 1,
        },
        {
            "hollow": {"inner": {}, "list": [{}]},
            "never": [],
            "grid": [[], [[]]],
            "deep": nested,
            "big": 1e22,
        },
        {
            "embedded": [
                ' [1, "{\\"k\\": \\"[null]\\"}"] ',
                "{broken",
                "3",
                "{} {}",
                "[NaN]",
            ]
        },
        [{"in_array": 1.0}, 5, '{"in_text": 1}', [{"too_deep": 1}], {"in_array": 2.5}],
        '{"whole_line": true}',
    ]
    lines = [json.dumps(document) for document in documents]
    lines += [
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1},{"a": 1}',
        '{"a": NaN}',
        "[1,]",
        "1 2",
    ]
    lines += ["\t", ' {"a": null} ', "\f"]
    arrival_times = [NOON, NOON + timedelta(days=28)]
    return [
        {
            "line_id": FIRST_ID + i,
            "feed": f"edge-{i % 2}",
            "received_at": arrival_times[i % 2],
            "line_text": text,
        }
        for i, text in enumerate(lines)
    ]


def employees():
    keys = [
        "777",
        "\t+0777\r\n",
        "777.0",
        "777L",
        "7 77",
        " 777",
        "٧٧٧",
        str(-(2**63)),
        str(2**63),
    ]
    return [
        {"emp_id": FIRST_ID + i, "emp_dept_id": key}
        for i, key in enumerate([*keys, "0" * 30 + "777"])
    ]
