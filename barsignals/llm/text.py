"""SQL expression builders for text, shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"


def literal(value: str) -> str:
    """Quote and escape ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, so that ``value`` is evaluated once per row.

    A regular column is not enough: the optimizer may inline it into a lambda in ``body``, where
    it would be re-evaluated for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def sanitize_utf8(text: str) -> str:
    """Replace invalid UTF-8 bytes so Python can decode the text. Null becomes an empty string."""
    return f"make_valid_utf8(coalesce({text}, ''))"


def split_words(text: str) -> str:
    """Split the text into words on ASCII whitespace. Null yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {WORD_PATTERN}, 0)"


def word_count(text: str) -> str:
    return f"bigint(size({split_words(text)}))"


def split_lines(text: str) -> str:
    """Split the text on line feeds. Null yields one empty line."""
    return f"split(coalesce({text}, ''), '\\n')"


def lower_ascii(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def in_fold(identifier: str, n_folds: int, fold: int) -> str:
    """Check whether the CRC32 of the id string assigns it to ``fold``. A null id is in no fold."""
    return f"(crc32(binary(string({identifier}))) % {n_folds} <=> {fold})"
