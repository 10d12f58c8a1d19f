"""Text renderings: log lines back from requests, and doubles as shortest round-trip decimals."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Functions of this module run inside Python workers; shipping them by value lets executors run
# them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def log_line(ip: Column, client_id: Column, user_id: Column, ts_raw: Column, method: Column,
             endpoint: Column, protocol: Column, status: Column, content_size: Column) -> Column:
    """Common Log Format line of a parsed request; a '-' size comes back as 0 (the parse is lossy).

    The status has three digits, as in the log, so that the line parses again.
    """
    return F.concat(
        ip, F.lit(" "), client_id, F.lit(" "), user_id, F.lit(" ["), ts_raw, F.lit('] "'),
        method, F.lit(" "), endpoint, F.lit(" "), protocol, F.lit('" '),
        F.lpad(status.cast("string"), 3, "0"), F.lit(" "), content_size.cast("string"),
    )


def _shortest(x: float) -> str:
    text = np.format_float_positional(x, unique=True, trim="0")
    return text


def joined_doubles_text(sep: str, trailing: bool):
    """A vectorized function of an array<double> column that joins its values as shortest decimals
    with ``sep`` between them (and after the last one when ``trailing``)."""

    @pandas_udf(StringType())
    def join(arrays: pd.Series) -> pd.Series:
        def render(arr):
            if arr is None:
                return None
            body = sep.join(_shortest(float(v)) for v in arr)
            return body + sep if trailing and len(arr) else body

        return arrays.map(render)

    return join


def center_text():
    """A vectorized function rendering a center's coordinates one per line (no trailing newline)."""
    return joined_doubles_text("\n", trailing=False)
