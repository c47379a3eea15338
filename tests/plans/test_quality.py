import pytest

from eventmart.plans.quality.dictionaries import DictionaryError
from eventmart.plans.quality.reports import dictionary_miss_audit
from tests.support import write_tables


def test_audit_reports_each_dictionary_with_null_or_duplicate_keys(spark, tmp_path):
    write_tables(
        tmp_path,
        employees=[(7, 1), (7, 2)],
        prod_types=[(None, 1)],
        departments=[(1, 0)],
    )
    with pytest.raises(DictionaryError) as exc_info:
        dictionary_miss_audit(spark, tmp_path)
    errors = str(exc_info.value).split("; ")
    assert [error.split()[1] for error in errors] == ["employees", "prod_types"]
