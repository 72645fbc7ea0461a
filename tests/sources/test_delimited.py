import random

import pytest

from patronkit.runtime import create_small_df
from patronkit.sources.delimited import publish_tsv, read_csv, write_csv

SCHEMA = "id bigint, x double, first string, last string"

# Synthetic values that exercise CSV parser edge cases.
EDGE_CASE_VALUES = [
    "",
    None,
    " ",
    '"',
    '""',
    "NULL",
    "nan",
    "NA",
    "\\N",
    "#x",
    "a\r\nb",
    "\r",
    "\n",
    "\\",
]
ALPHABET = [
    '"',
    "\\",
    ",",
    "\t",
    "\n",
    "\r",
    " ",
    "a",
    "'",
    "#",
    "é",
    "\U0001f600",
    "\ufeff",
    "\0",
]


@pytest.mark.parametrize("separator", [",", "\t"])
def test_round_trip_preserves_arbitrary_text(spark, tmp_path, separator):
    rng = random.Random(9)
    texts = EDGE_CASE_VALUES + [
        "".join(rng.choices(ALPHABET, k=rng.randint(1, 6))) for _ in range(2000)
    ]
    rows = [(i, rng.random() * 1e9, text, texts[-i]) for i, text in enumerate(texts)]
    write_csv(create_small_df(spark, rows, SCHEMA), f"{tmp_path}/files", separator)
    result = read_csv(spark, f"{tmp_path}/files", SCHEMA, separator).collect()
    assert sorted(map(tuple, result)) == rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_external_csv_columns_map_to_schema_by_position(spark, tmp_path, line_end):
    lines = [",Price,Title,Text", '0,1.5,,"a, ""b"""', "1,,plain,c", ""]
    (tmp_path / "in.csv").write_bytes(line_end.join(lines).encode())
    result = read_csv(spark, f"{tmp_path}/in.csv", SCHEMA).collect()
    assert list(map(tuple, result)) == [
        (0, 1.5, None, 'a, "b"'),
        (1, None, "plain", "c"),
    ]


def test_read_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id,x,first,last\n1,cheap,a,b\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, f"{tmp_path}/in.csv", SCHEMA).collect()


def test_existing_directory_is_not_overwritten(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.range(1), str(tmp_path))


def test_publish_tsv_does_not_quote_fields(spark, tmp_path):
    rows = [(1, None, 'say "hi"\tthere\n', "")]
    publish_tsv(create_small_df(spark, rows, SCHEMA), str(tmp_path), "report")
    (file,) = (tmp_path / "report").glob("*.csv")
    assert file.read_text() == 'id\tx\tfirst\tlast\n1\t\tsay "hi" there \t\n'
