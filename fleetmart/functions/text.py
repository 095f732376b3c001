"""String expressions that handle all Unicode whitespace. Spark's built-in `trim` only removes spaces."""

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_WHITE_SPACE_SQL = (
    "'" + "".join(f"\\u{code_point:04x}" for code_point in WHITE_SPACE) + "'"
)


def trim_white_space(text: str) -> str:
    """Trim leading and trailing whitespace from `text`."""
    return f"btrim({text}, {_WHITE_SPACE_SQL})"


def remove_white_space(text: str) -> str:
    """Remove all whitespace from `text`."""
    return f"translate({text}, {_WHITE_SPACE_SQL}, '')"


def extract_digits(text: str) -> str:
    """Remove all characters except the digits 0-9 from `text`."""
    return f"regexp_replace({text}, '[^0-9]+', '')"


def has_text(text: str) -> str:
    """Check that `text` is neither null nor blank. The result is never null."""
    return f"coalesce({trim_white_space(text)} <> '', false)"


def lone_space_as_empty(text: str) -> str:
    """Normalize the order system's "no card" placeholder, a single space, to an empty string."""
    return f"if({text} = ' ', '', {text})"
