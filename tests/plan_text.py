"""The physical plan of a DataFrame as text, for plan assertions."""

import contextlib
import io


def plan_text(frame, mode="formatted"):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        frame.explain(mode)
    return buffer.getvalue()
