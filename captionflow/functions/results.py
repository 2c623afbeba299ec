"""Column functions over captioning result texts of the batch and upload paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact result texts and prefixes written by the batch (URL) path.
URL_UNAVAILABLE = "URL Unavailable"
ERROR_EMPTY_URL = "ERROR_EMPTY_URL"
ERROR_ID_EXTRACTION_FAILED = "ERROR_ID_EXTRACTION_FAILED"
ERROR_DOWNLOAD_HTTP_PREFIX = "ERROR_DOWNLOAD_HTTP_"
ERROR_CAPTION_FAILED_PREFIX = "ERROR_CAPTION_FAILED_"
ERROR_PROCESS_WRAPPER_PREFIX = "ERROR_PROCESS_WRAPPER_"

# Exact result texts and wrappers written by the upload path.
UPLOAD_EMPTY_IMAGE = "ERROR: Empty image data received"
UPLOAD_CAPTION_FAILED = ("ERROR: Caption generation failed (", ")")
UPLOAD_WRAPPER_FAILED = ("ERROR: Processing wrapper failed (", ")")
UPLOAD_TASK_FAILED_PREFIX = "ERROR: Task failed - "
UPLOAD_ERROR_PREFIX = "ERROR:"

# Outcome classes used by the run counters.
SUCCESS, UNAVAILABLE, ERROR, PENDING = "success", "unavailable", "error", "pending"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_outcome(result, finished_at=None) -> Column:
    """Outcome class of a batch task, in the order the run counters test it.

    Pending when it has not finished; a crashed task (NULL result) is an error;
    the exact unavailable text is unavailable; any text containing ``ERROR``,
    captions included, is an error; anything else is a success.
    """
    r = _col(result)
    expr = F.when(r.isNull(), F.lit(ERROR))
    if finished_at is not None:
        expr = F.when(_col(finished_at).isNull(), F.lit(PENDING)).when(r.isNull(), F.lit(ERROR))
    return (expr.when(r == F.lit(URL_UNAVAILABLE), F.lit(UNAVAILABLE))
            .when(r.contains("ERROR"), F.lit(ERROR))
            .otherwise(F.lit(SUCCESS)))


def _after(r: Column, prefix: str) -> Column:
    return F.substring(r, len(prefix) + 1, 1 << 30)


def _wrapped(r: Column, wrapper: tuple[str, str]) -> tuple[Column, Column]:
    head, tail = wrapper
    inner_len = F.length(r) - F.lit(len(head) + len(tail))
    cond = r.startswith(head) & r.endswith(tail) & (inner_len > 0)
    return cond, F.substring(r, F.lit(len(head) + 1), inner_len)


def parse_batch_result(result) -> tuple[Column, Column]:
    """(error_code, error_detail) of a batch result text; both NULL for a caption."""
    r = _col(result)
    http = r.startswith(ERROR_DOWNLOAD_HTTP_PREFIX) & (F.length(r) > len(ERROR_DOWNLOAD_HTTP_PREFIX))
    cap = r.startswith(ERROR_CAPTION_FAILED_PREFIX) & (F.length(r) > len(ERROR_CAPTION_FAILED_PREFIX))
    wrap = r.startswith(ERROR_PROCESS_WRAPPER_PREFIX) & (F.length(r) > len(ERROR_PROCESS_WRAPPER_PREFIX))
    code = (F.when(r == ERROR_EMPTY_URL, F.lit("empty_url"))
            .when(r == ERROR_ID_EXTRACTION_FAILED, F.lit("no_id"))
            .when(r == URL_UNAVAILABLE, F.lit("unavailable"))
            .when(http, F.lit("http"))
            .when(cap, F.lit("caption"))
            .when(wrap, F.lit("wrapper")))
    detail = (F.when(http, _after(r, ERROR_DOWNLOAD_HTTP_PREFIX))
              .when(cap, _after(r, ERROR_CAPTION_FAILED_PREFIX))
              .when(wrap, _after(r, ERROR_PROCESS_WRAPPER_PREFIX)))
    return code, detail


def parse_upload_result(result) -> tuple[Column, Column]:
    """(error_code, error_detail) of an upload result text; both NULL for a caption."""
    r = _col(result)
    cap, cap_detail = _wrapped(r, UPLOAD_CAPTION_FAILED)
    wrap, wrap_detail = _wrapped(r, UPLOAD_WRAPPER_FAILED)
    task = r.startswith(UPLOAD_TASK_FAILED_PREFIX) & (F.length(r) > len(UPLOAD_TASK_FAILED_PREFIX))
    code = (F.when(r == UPLOAD_EMPTY_IMAGE, F.lit("empty_image"))
            .when(cap, F.lit("caption"))
            .when(wrap, F.lit("wrapper"))
            .when(task, F.lit("task")))
    detail = (F.when(cap, cap_detail)
              .when(wrap, wrap_detail)
              .when(task, _after(r, UPLOAD_TASK_FAILED_PREFIX)))
    return code, detail


def render_upload_text(batch_result) -> Column:
    """Batch result text in the upload path's wording; other texts stay unchanged."""
    r = _col(batch_result)
    cap = r.startswith(ERROR_CAPTION_FAILED_PREFIX) & (F.length(r) > len(ERROR_CAPTION_FAILED_PREFIX))
    wrap = r.startswith(ERROR_PROCESS_WRAPPER_PREFIX) & (F.length(r) > len(ERROR_PROCESS_WRAPPER_PREFIX))
    return (F.when(cap, F.concat(F.lit(UPLOAD_CAPTION_FAILED[0]), _after(r, ERROR_CAPTION_FAILED_PREFIX),
                                 F.lit(UPLOAD_CAPTION_FAILED[1])))
            .when(wrap, F.concat(F.lit(UPLOAD_WRAPPER_FAILED[0]), _after(r, ERROR_PROCESS_WRAPPER_PREFIX),
                                 F.lit(UPLOAD_WRAPPER_FAILED[1])))
            .otherwise(r))


def result_state(result) -> Column:
    """Display state of an upload item: pending, error or caption."""
    r = _col(result)
    return (F.when(r.isNull() | (r == F.lit("")), F.lit("pending"))
            .when(r.startswith(UPLOAD_ERROR_PREFIX), F.lit("error"))
            .otherwise(F.lit("caption")))


def batch_error_text(error_code, error_detail, intended_http_text: bool = False) -> Column:
    """Render a batch failure (error_code, error_detail) as the worker's result text.

    HTTP failures read ``URL Unavailable``, as the workers actually report them;
    ``intended_http_text=True`` gives ``ERROR_DOWNLOAD_HTTP_<status>`` instead.
    """
    code, detail = _col(error_code), _col(error_detail)
    http_text = (F.concat(F.lit(ERROR_DOWNLOAD_HTTP_PREFIX), detail) if intended_http_text
                 else F.lit(URL_UNAVAILABLE))
    return (F.when(code == "empty_url", F.lit(ERROR_EMPTY_URL))
            .when(code == "no_id", F.lit(ERROR_ID_EXTRACTION_FAILED))
            .when(code == "http", http_text)
            .when(code == "request", F.lit(URL_UNAVAILABLE))
            .when(code == "caption", F.concat(F.lit(ERROR_CAPTION_FAILED_PREFIX), detail))
            .when(code == "wrapper", F.concat(F.lit(ERROR_PROCESS_WRAPPER_PREFIX), detail)))


def upload_error_text(error_code, error_detail) -> Column:
    """Render an upload failure (error_code, error_detail) as the upload path's result text."""
    code, detail = _col(error_code), _col(error_detail)
    return (F.when(code == "empty_image", F.lit(UPLOAD_EMPTY_IMAGE))
            .when(code == "caption", F.concat(F.lit(UPLOAD_CAPTION_FAILED[0]), detail,
                                              F.lit(UPLOAD_CAPTION_FAILED[1])))
            .when(code == "wrapper", F.concat(F.lit(UPLOAD_WRAPPER_FAILED[0]), detail,
                                              F.lit(UPLOAD_WRAPPER_FAILED[1])))
            .when(code == "task", F.concat(F.lit(UPLOAD_TASK_FAILED_PREFIX), detail)))
