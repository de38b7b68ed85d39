"""The physical plan of a DataFrame as text, from its public ``explain`` output."""

import contextlib
import io


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()
