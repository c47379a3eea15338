import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from eventmart.functions.times import EPOCH
from eventmart.sources.schemas import INPUT_SCHEMAS, SchemaError
from eventmart.sources.source import Source
from tests.support import assert_same_rows, make_df, jan


def read_states(spark, source):
    return source.read(spark, INPUT_SCHEMAS["item_states"], "item_states")


def make_text_source(folder, file_format, text, **options):
    (folder / f"export.{file_format}").write_text(text, encoding="utf-8", newline="")
    return Source(file_format, str(folder / f"export.{file_format}"), options)


def test_csv_maps_columns_by_header_and_preserves_values(spark, tmp_path, as_if_huge):
    # The garbled state codes are synthetic test data.
    text = (
        "DT,note,state_id,item_id\n"
        '2024-01-05 03:00:00,x," a,""b""\\\nc\r\n",9007199254740993\n'
        '1970-01-01T00:00:00Z,x,"",1\n'
        "<null>,x,NULL,2\n"
        "<null>,<null>,<null>,<null>\n"
    )
    assert_same_rows(
        read_states(spark, make_text_source(tmp_path, "csv", text, nullValue="<null>")),
        [
            (2**53 + 1, ' a,"b"\\\nc\r\n', jan(5, "03:00")),
            (1, "", EPOCH),
            (2, "NULL", None),
            [None] * 3,
        ],
    )


def test_reads_headerless_csv_and_json_arrays(spark, tmp_path):
    json_array = '[\n{"item_id": 1, "state_id": "FTC",\n"dt": "2024-01-05"}\n]'
    for source in (
        make_text_source(tmp_path, "csv", "1,FTC,2024-01-05\n", header=False),
        make_text_source(tmp_path, "json", json_array, multiLine="true"),
    ):
        assert_same_rows(read_states(spark, source), [(1, "FTC", jan(5))])


def test_json_fields_may_first_appear_in_later_records(spark, tmp_path):
    text = '{}\n{"item_id": 1}\n{"state_id": "", "dt": null}\n'
    assert_same_rows(
        read_states(spark, make_text_source(tmp_path, "json", text)),
        [(None, None, None), (1, None, None), (None, "", None)],
    )


@pytest.mark.parametrize("kind", ["csv", "json", "orc", "parquet"])
def test_rejects_source_missing_required_column(spark, tmp_path, kind):
    incomplete_df = make_df(spark, "item_id bigint, dt timestamp", [(1, jan(1))])
    incomplete_df.write.format(kind).option("header", "true").save(
        str(tmp_path / "export")
    )
    with pytest.raises(
        SchemaError, match="item_states lacks required columns: state_id$"
    ):
        read_states(spark, Source(kind, str(tmp_path / "export")))


def test_malformed_value_raises_instead_of_becoming_null(spark, tmp_path):
    source = make_text_source(
        tmp_path, "csv", "item_id,state_id,dt\n1x,FTC,2024-01-01\n"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        read_states(spark, source).collect()


def test_casts_unsigned_ids_and_naive_timestamps(spark, tmp_path, as_if_huge):
    columns = {
        "item_id": pa.array([2**63 - 1], pa.uint64()),
        "State_Id": ["FTC"],
        "dt": [datetime(2024, 1, 5, 3)],
    }
    pq.write_table(pa.table(columns), tmp_path / "states.parquet")
    states_df = read_states(spark, Source(path=str(tmp_path)))
    assert states_df.columns == INPUT_SCHEMAS["item_states"].names
    assert_same_rows(states_df, [(2**63 - 1, "FTC", jan(5, "03:00"))])
