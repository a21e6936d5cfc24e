"""Small tables of edge-case test data. All rows are synthetic, including the malformed ones.

Each table is a directory of several part files, whereas the supplied tables are single files.
"""

import itertools
import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

FIRST_DAY = datetime(2025, 5, 10)
CLUSTER_CENTERS = np.array([[2.0, 2, 2, 2], [8, 2, 5, 1], [5, 9, 1, 6]])
LABELS = [
    "a",
    "A",
    "a ",
    "1",
    "10",
    "a+b",
    "a, tall",
    "é",
    "e\u0301",
    "\uff0a",
    "\U0001f33f",
]

TEXTS = [
    None,
    "",
    "   ",
    " a  b ",
    "a\tb\fc\x0bd",
    "\t",
    "a\xa0b\u3000c\u2028d\u0085e",
    "\ufeffmarked line",
    "The the THE, (the) the's",
    "TITLE İstanbul ΟΔΟΣ é e\u0301",
    "\uff0a \U0001f33f \uff0a \U0001f33f",
    "(word,3) 12 , ) \\ \x00",
    "long " * 3000 + "x" * 20000,
]

VALID_NUMBER_STRINGS = [
    " 3.1",
    "3.1\t",
    "\x0b3\f",
    "+3.",
    "-.5",
    "3.100E+00",
    "1e-999",
    "-0.0",
    "0004",
]
INVALID_NUMBER_STRINGS = [
    "",
    " ",
    "?",
    "-",
    ".",
    "1e",
    "1e999",
    "NaN",
    "Infinity",
    "3d",
    "0x1p3",
    "1 2",
    "٣",
]
POINT_TEXTS = [
    None,
    "",
    " \t",
    "\f",
    ",,,,",
    "x1,x2,x3,x4,label",
    "1,2,3",
    "1,2,3,4",
    "1,2,3,4,",
    "1,2,3,4, ",
    "1,2,3,4,a,,",
    "1,2,3,4,5,a",
    '1,2,3,4,"a, tall"',
    '"1",2,3,4,"say ""a"""',
    '1,2,3,4,""',
    '1,2,3,4,"open',
    "1,2,3,4\u2028,a",
    *(f"1,{text},3,4,a" for text in VALID_NUMBER_STRINGS + INVALID_NUMBER_STRINGS),
]

COUNT_TEXTS = [
    None,
    "",
    "(a,1)",
    "(a,1)",
    "(,7)",
    "(zov,,3)",
    "((b),002)",
    "(12,0)",
    "(big,999999999999999)",
    "(big,1000000000000000)",
    "(a\u2028b,4)",
    "(a,4)\u2028",
    "(\U0001f33f,5)",
    "(\uff0a,5)",
    "(a,-1)",
    "(a,1.5)",
    "(a,1",
    "a\t2",
    "\t9",
    "a\tb\t3",
    "a\t",
    "a\t\u0663",
    "the\t4 ",
    "long\t0",
]


def _write(output_dir: Path, name: str, schema: dict, rows: list[tuple]) -> None:
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    (output_dir / f"{name}.parquet").mkdir()
    for part in range(3):
        part_table = table.take(np.arange(part, len(rows), 3))
        pq.write_table(
            part_table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
        )


def _make_timestamps(row_index: int) -> tuple[datetime | None, datetime]:
    """Return event and arrival times that exercise the midnight boundary and lateness threshold."""
    day = timedelta(days=1)
    delays = [timedelta(0), day, day + timedelta(microseconds=1), -timedelta(hours=2)]
    received_at = FIRST_DAY + timedelta(
        days=row_index % 4, microseconds=-(row_index % 3)
    )
    return (
        None if row_index % 11 == 10 else received_at - delays[row_index // 4 % 4]
    ), received_at


def _format_point(point: np.ndarray, label: str) -> str:
    return ",".join([*map(str, point), label])


def write_edge_case_tables(output_dir: Path) -> str:
    """Write all edge-case tables to ``output_dir`` and return its path."""
    rng = np.random.default_rng(5)
    long_type = pa.int64()
    string_type = pa.string()
    double_type = pa.float64()
    timestamp_type = pa.timestamp("us")
    points = (
        CLUSTER_CENTERS[rng.integers(3, size=150)] + rng.normal(size=(150, 4))
    ).round(3)
    points[:40] = points[0]
    labels = itertools.cycle(LABELS)

    folders = [None, "", "a", "A"]
    text_rows = [
        (i // 5, i * 70, folders[i // 5 % 4], *_make_timestamps(i), t)
        for i, t in enumerate(TEXTS * 3)
    ]
    text_rows += [*text_rows[::4], (-(2**62), 0, "blank", *_make_timestamps(0), None)]
    schema = {"file_id": long_type, "line_no": long_type, "folder": string_type}
    schema |= {
        "written_at": timestamp_type,
        "received_at": timestamp_type,
        "line": string_type,
    }
    _write(output_dir, "text_lines", schema, text_rows)

    runs = [
        (1, "pair"),
        (2, "tab"),
        (7, "pair"),
        (7, "tab"),
        (2**40, "other"),
        (2**40, ""),
    ]
    count_rows = [
        (i, *run, t) for i, (run, t) in enumerate(itertools.product(runs, COUNT_TEXTS))
    ]
    schema = {
        "line_id": long_type,
        "run_id": long_type,
        "style": string_type,
        "line": string_type,
    }
    _write(output_dir, "count_lines", schema, count_rows)

    point_lines = POINT_TEXTS + [_format_point(point, next(labels)) for point in points]
    schema = {"line_id": long_type, "file_name": string_type, "line": string_type}
    point_rows = [(i * 7 - 50, "aA"[i % 2], line) for i, line in enumerate(point_lines)]
    _write(output_dir, "point_lines", schema, point_rows)

    measurements = [
        *points.tolist(),
        [0.0, -0.0, 0.0, 0.0],
        [2e-4, 2.0**-44, 1e-3, -9.5],
        [40.0, 30.0, 20.0, 10.0],
        *(
            [1.0, invalid, 1.0, 1.0]
            for invalid in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    nullable_labels = itertools.cycle([*LABELS, None, ""])
    specimen_rows = [
        (
            2**61 - i,
            [1, 1, None, i // 9][i % 4],
            *row,
            next(nullable_labels),
            *_make_timestamps(i),
        )
        for i, row in enumerate(measurements)
    ]
    schema = {"specimen_id": long_type, "site_id": long_type} | {
        f"x{i}": double_type for i in range(1, 5)
    }
    schema |= {
        "label": string_type,
        "measured_at": timestamp_type,
        "received_at": timestamp_type,
    }
    _write(output_dir, "specimens", schema, specimen_rows)

    for name, columns, dimensions, element_type, label_type, label_values in [
        (
            "wide_points",
            ("point_id", "features"),
            32,
            double_type,
            string_type,
            nullable_labels,
        ),
        (
            "embeddings",
            ("vec_id", "embedding"),
            64,
            pa.float32(),
            pa.int32(),
            [2, 10, None] * 50,
        ),
    ]:
        vectors = rng.normal(size=(120, dimensions)).round(2).tolist()
        vectors += [vectors[0]] * 5 + [None, [], vectors[1][1:], [*vectors[1], 1.0]]
        vectors += [
            [invalid, *vectors[2][1:]]
            for invalid in (None, math.nan, math.inf, -math.inf)
        ]
        schema = dict(zip(columns, (long_type, pa.list_(element_type)))) | {
            "label": label_type
        }
        _write(
            output_dir,
            name,
            schema,
            list(zip(itertools.count(-9), vectors, label_values)),
        )

    edge_case_lines = [
        None,
        "",
        "0,\t1,2,3,4,a",
        "4,\t1,2,3,4,a",
        "01,\t1,2,3,4,a",
        " 1,\t1,2,3,4,a",
        "1",
    ]
    edge_case_lines += [f"2,\t{line}" for line in POINT_TEXTS[1:]]
    assignment_rows = [
        (round_no, line)
        for round_no, n_clusters, n_points in [
            (0, 3, 150),
            (1, 2, 150),
            (2, 3, 90),
            (4, 3, 0),
            (5, 1, 9),
        ]
        for line in edge_case_lines
        + [
            f"{i % n_clusters + 1},\t {_format_point(points[i], next(labels))}"
            for i in range(n_points)
        ]
    ]
    schema = {"line_id": long_type, "round_no": long_type, "line": string_type}
    _write(
        output_dir,
        "assignment_lines",
        schema,
        [(i, *row) for i, row in enumerate(assignment_rows)],
    )

    valid_lines = [_format_point(center, "b+a") for center in CLUSTER_CENTERS]
    centroid_files = {
        ("main", 0): valid_lines,
        ("main", 1): valid_lines,
        ("main", 2): ["2.5, 2 ,2,2,a, tall", valid_lines[1], "5.0E0,9,1,6,"],
        ("main", 3): [valid_lines[0], None, valid_lines[2]],
        ("main", 10): [valid_lines[0], valid_lines[1], "5.0,9.0,1.0,6."],
        ("_odd/name: 50% +é", 0): ["0.0,0.0,0.0,0.0,", "NaN,0,0,0,a"],
        ("", 0): valid_lines[:1],
        ("", 1): valid_lines[1:2],
    }
    centroid_rows = [
        (*key, i, line)
        for key, lines in centroid_files.items()
        for i, line in enumerate(lines)
    ]
    centroid_rows.append(("gap", 0, 2, valid_lines[0]))
    schema = {
        "run_name": string_type,
        "round_no": long_type,
        "line_no": long_type,
        "line": string_type,
    }
    _write(output_dir, "centroid_lines", schema, centroid_rows)

    models = {f"k{k}": rng.uniform(1, 8, size=(k, 4)) for k in range(2, 9)}
    models["k8"][7] = [2e23, -1.5e7, 2e-4, 0.0]
    models["gaps"] = np.vstack(
        [
            CLUSTER_CENTERS[0] + 900,
            CLUSTER_CENTERS,
            CLUSTER_CENTERS[1],
            CLUSTER_CENTERS[0] - 900,
        ]
    )
    models["wide16"] = rng.normal(size=(16, 32))
    models["wide1000"] = np.tile(rng.normal(size=(500, 32)), (2, 1))
    center_rows = [
        (name, *row)
        for name, model in models.items()
        for row in enumerate(model.tolist())
    ]
    schema = {
        "model_name": string_type,
        "cluster_no": long_type,
        "center": pa.list_(double_type),
    }
    _write(output_dir, "start_centers", schema, center_rows)

    documents = [*TEXTS, "a a\r\n\r\n b\rc \n", "\n", "a a\r\n\r\n b\rc \n"]
    _write(
        output_dir,
        "documents",
        {"doc_id": long_type, "text": string_type},
        list(enumerate(documents)),
    )
    return str(output_dir)
