"""Column functions (Column -> Column) used by every captionflow job."""

from .filenames import fold_to_ascii, has_allowed_extension, safe_filename, upload_outcome
from .results import (batch_error_text, classify_outcome, parse_batch_result, parse_upload_result,
                      render_upload_text, result_state, upload_error_text)
from .text import (clean_caption, id_cache_key, image_id, is_blank, is_not_blank, strip_text,
                   url_cache_key, url_extension, url_form)

__all__ = [
    "batch_error_text", "classify_outcome", "clean_caption", "fold_to_ascii", "has_allowed_extension",
    "id_cache_key", "image_id", "is_blank", "is_not_blank", "parse_batch_result", "parse_upload_result",
    "render_upload_text", "result_state", "safe_filename", "strip_text", "upload_error_text",
    "upload_outcome", "url_cache_key", "url_extension", "url_form",
]
