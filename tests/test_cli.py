"""The command line lists every job with a description and converts parameters."""

import datetime as dt

from larder import __main__ as cli


def test_parameter_values_are_converted():
    assert cli._value("14") == 14 and cli._value("0.5") == 0.5
    assert cli._value("2025-06-01") == dt.date(2025, 6, 1)
    assert cli._value("xgboost") == "xgboost"
