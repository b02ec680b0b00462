"""Tests for ingesting JSON Lines landing files. The corrupt lines are synthetic."""

import gzip

from shelfwatch.plans.intake.admission import admit_lines
from shelfwatch.plans.intake.landing import classify_lines
from shelfwatch.plans.intake.queries import ingest_landing_files
from shelfwatch.sources.inputs import read_landing_folder
from tests.compare import assert_same_rows, sql_rows
from tests.made_up import make_df, json_line


def make_landing_lines_df(spark, texts):
    return make_df(
        spark,
        "landing_lines",
        *({"line_no": n, "json_text": text} for n, text in enumerate(texts)),
    )


def test_record_requires_single_well_formed_json_object(spark):
    valid_line = json_line()
    lines_by_status = {
        "valid": [
            valid_line,
            f" \t{valid_line}\r",
            json_line(', "debug": {"Price": [1, {}]}'),
            json_line(', "price": null'),
        ],
        "invalid": [
            "{}",
            json_line(', "Price": null'),
            json_line(', "Ratings": 1.0'),
            valid_line.replace("Key", "key"),
        ],
        "blank": ["", " \x00\t"],
        "corrupt": [
            *(
                valid_line + suffix
                for suffix in (
                    "x",
                    "}",
                    "]",
                    ",",
                    ",{}",
                    valid_line,
                    '],"a":[1',
                    "\x00",
                )
            ),
            *(
                json_line(extra)
                for extra in (
                    ",",
                    ', "a": NaN',
                    ', "a": 01',
                    ', "Stars": "\\x"',
                    ', "Stars": "\t"',
                )
            ),
            valid_line + ',{"__end__":""}]} junk',
            *(
                json_line(f', "Price": {value}')
                for value in ("[1,]", '{"a"}', "[1}", "1 2", "truey", '"a', "[{}")
            ),
            *(
                valid_line[:-1],
                valid_line.replace('"', "'"),
                f"[{valid_line}]",
                "null",
                "7",
                '"text"',
                "\xa0",
                "INFO {}",
            ),
        ],
    }
    expected = [
        (text, status) for status, texts in lines_by_status.items() for text in texts
    ]
    actual = (
        classify_lines(make_landing_lines_df(spark, [text for text, _ in expected]))
        .orderBy("line_no")
        .collect()
    )
    assert [
        (text, row.status) for (text, _), row in zip(expected, actual, strict=True)
    ] == expected


def test_non_string_values_keep_raw_json_and_last_duplicate_key_wins(spark):
    extra_fields = ', "Price": 2.50, "Ratings": 7, "SKU_ID": 1e3, "Stars": true, "Product": "\\u00e9 \\"Price\\": 1,"'
    text = json_line(extra_fields)
    actual_df = classify_lines(make_landing_lines_df(spark, [text])).select(
        "price", "ratings", "sku_id", "stars", "product"
    )
    assert actual_df.collect() == [(250, 7, "1e3", "true", 'é "Price": 1,')]


def test_preserves_nested_json_text_and_decodes_escaped_keys(spark):
    nested_json = '[ {"a":\t"]\\"}\\\\"}, [1.0,true] ]'
    cases = {
        ', "Product": {"Price":1}': (100, '{"Price":1}'),
        ', "Price": {"amount":3.50}': (350, "p"),
        ', "Price": [2.50], "Product": 1.10': (250, "1.10"),
        ', "Pr\\u0069ce": 2.50': (250, "p"),
        f', "Product": {nested_json} , "__corrupt__": "x"': (100, nested_json),
    }
    actual_df = (
        classify_lines(make_landing_lines_df(spark, map(json_line, cases)))
        .orderBy("line_no")
        .select("price", "product")
    )
    assert actual_df.collect() == list(cases.values())


def test_each_file_gets_unique_batch_id_regardless_of_name(spark, tmp_path):
    names = [
        "a/2025-05-01.jsonl",
        "a/2025-06-01.jsonl",
        "a/1.jsonl",
        "a/01.jsonl",
        "a/1.json",
        "b/1.jsonl",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)
    lines = read_landing_folder(spark, f"{tmp_path}/*").collect()
    assert len({row.batch_id for row in lines}) == len(names) and all(
        row.file == row.json_text for row in lines
    )
    batch_ids = dict(
        read_landing_folder(spark, f"{tmp_path}/a").select("file", "batch_id").collect()
    )
    assert batch_ids["1.jsonl"] == 1 and len(set(batch_ids.values())) == 5


def test_bad_lines_are_quarantined_with_raw_text(spark, store):
    assert (
        admit_lines(
            make_landing_lines_df(spark, [json_line(), "", "{", "{}"]), store, "run"
        ).count()
        == 1
    )
    rejected_df = store.read("rejected_lines").select("line_no", "json_text", "reason")
    assert_same_rows(rejected_df, [(2, "{", "corrupt"), (3, "{}", "missing_keyword")])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    texts = ["" if n % 7 == 0 else f"{n:>200}" for n in range(1, 5_001)]
    (tmp_path / "12.jsonl").write_text("\n".join(texts))
    (tmp_path / "13.jsonl.gz").write_bytes(gzip.compress(b"a\r\nb\r\n"))
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4
    expected = [(n, text, "12.jsonl") for n, text in enumerate(texts, 1)]
    expected += [(1, "a", "13.jsonl.gz"), (2, "b", "13.jsonl.gz")]
    assert_same_rows(
        read_landing_folder(spark, str(tmp_path)).drop("batch_id"), expected
    )


def test_folder_ingestion_matches_table_ingestion(spark, tiny_dir, tmp_path):
    files_sql = "SELECT batch_id, string_agg(json_text || chr(10), '' ORDER BY line_no) FROM landing_lines GROUP BY 1"
    for batch_id, content in sql_rows(tiny_dir, files_sql):
        (tmp_path / f"{batch_id}.jsonl").write_text(content, encoding="utf-8")
    assert_same_rows(
        ingest_landing_files(spark, tiny_dir, str(tmp_path)),
        ingest_landing_files(spark, tiny_dir),
    )
