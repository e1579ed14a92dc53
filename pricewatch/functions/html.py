"""Column expressions that read the product-page template.

The shop's page carries the price as the first text of the first child element
of the first ``div`` with ``itemprop="offers"``. Under the first ``div`` with
``value="Description_0"`` sit four nested first-child ``div``s; the innermost
holds the name element, a whitespace text node and the article-number element.

Comments and scripts are emptied first, so markup inside them counts for nothing. The
price and the start of the name element are located with one regular expression each. An
element ends at the end tag that brings the depth of elements of its name back to zero:
where none is nested, a regular expression finds it, otherwise a count over the text split
at the tags of that name. Texts are then cleaned with further built-in expressions (tag
removal, character-reference decoding, Unicode whitespace stripping). Everything stays in
the JVM; no Python runs per page.

The expressions are written as Spark SQL text and turned into one Column each,
so building them costs one call into the JVM rather than hundreds.
"""

from __future__ import annotations

from html.entities import html5

from pricewatch.functions.text import DIGITS_PATTERN, STRIP_PATTERN

# Java-regex pieces; quotes are written as \x22 (") and \x27 (') so the
# patterns can sit inside SQL raw string literals. Quantifiers are possessive
# where a part has only one reading, so long pages cost no backtracking.
_VOID = "area|base|br|col|embed|hr|img|input|link|meta|param|source|track|wbr"
_TAG_NAME = r"[A-Za-z][^\s/>]*+(?=[\s>/])"
# An element that can have children, and any attributes up to the end of its tag.
_PARENT_NAME = rf"(?!(?:{_VOID})[\s>/]){_TAG_NAME}"
_QUOTED = r"(?:\x22[^\x22]*+\x22|\x27[^\x27]*+\x27)"
_ATTRIBUTES = rf"[^>\x22\x27]*+(?:{_QUOTED}[^>\x22\x27]*+)*+>"
# Text and comments between one tag and the next.
_GAP = r"[^<]*+(?:<!--.*?-->[^<]*+)*+"
_OPEN_DIV = rf"<div(?=[\s>/]){_ATTRIBUTES}"


def _div_with(attribute: str, value: str) -> str:
    """The start tag of a ``div`` whose ``attribute`` is ``value``, wherever it stands in the tag."""
    other = rf"(?!{attribute}\s*=)[^\s=>/\x22\x27]++(?:\s*+=\s*+(?:{_QUOTED}|[^\s>\x22\x27]++))?+"
    quoted = rf"(?:\x22{value}\x22|\x27{value}\x27|{value}(?=[\s>/]))"
    return rf"<div(?:[\s/]++{other})*+[\s/]++{attribute}\s*+=\s*+{quoted}{_ATTRIBUTES}"


# Comments and scripts: what they hold is no markup. An unclosed one reaches to the end of the page.
_HIDDEN = r"(?si)<!--.*?(?:-->|\z)|(<(script|style)(?=[\s/>])[^>]*+>).*?(</\2\s*+>|\z)"

# First offers div, then (optionally) the text that opens its first child element.
PRICE_PATTERN = "(?si)" + _div_with("itemprop", "offers") + rf"(?:{_GAP}<{_PARENT_NAME}{_ATTRIBUTES}(?:<!---->)*+([^<]*))?"

# First description div, then (optionally) four nested first-child divs and all that follows inside the innermost.
DESCRIPTION_PATTERN = "(?si)" + _div_with("value", "Description_0") + rf"(?:(?:{_GAP}{_OPEN_DIV}){{4}}(.*))?"

# The start tag of the next element, and a whole element that holds no other of its name.
_START_PATTERN = rf"(?si)^{_GAP}<({_PARENT_NAME}){_ATTRIBUTES}"
_FLAT_PATTERN = rf"{_START_PATTERN}([^<]*+(?:<(?!/?\1[\s/>])[^<]*+)*+)</\1\s*+>"

# The standard's named character references, as name=code points in hexadecimal UTF-32.
NAMED_REFERENCES = "|".join(
    f"{name[:-1]}={text.encode('utf-32-be').hex()}" for name, text in sorted(html5.items()) if name.endswith(";")
)


def raw(text: str) -> str:
    """A Spark SQL raw string literal holding ``text``."""
    if "'" in text:
        raise ValueError("pattern must not contain a single quote")
    return f"r'{text}'"


def _code_point_sql(code: str) -> str:
    """SQL for the character of a code point; U+FFFD when the code point is invalid."""
    valid = f"({code} > 0 AND {code} <= 1114111 AND NOT ({code} >= 55296 AND {code} <= 57343))"
    return f"decode(unhex(lpad(hex(CASE WHEN {valid} THEN {code} ELSE 65533 END), 8, '0')), 'UTF-32')"


def decode_references_sql(text: str) -> str:
    """SQL decoding numeric (``&#39;``, ``&#x27;``) and the standard's named references in ``text``."""
    dec = f"regexp_extract(p, {raw('^#0*([0-9]+);')}, 1)"
    hexa = f"regexp_extract(p, {raw('^#[xX]0*([0-9a-fA-F]+);')}, 1)"
    name = f"regexp_extract(p, {raw('^([A-Za-z][A-Za-z0-9]*);')}, 1)"
    known = f"try_element_at(str_to_map('{NAMED_REFERENCES}', '[|]', '='), {name})"
    tail = "substring(p, instr(p, ';') + 1)"
    code = f"coalesce(try_cast({dec} AS INT), 0)"
    wide = f"CASE WHEN length({hexa}) > 6 THEN 0 ELSE CAST(conv({hexa}, 16, 10) AS INT) END"
    branches = [
        f"WHEN {dec} != '' THEN concat({_code_point_sql(code)}, {tail})",
        f"WHEN {hexa} != '' THEN concat({_code_point_sql(f'({wide})')}, {tail})",
        f"WHEN {name} != '' THEN coalesce(concat(decode(unhex({known}), 'UTF-32'), {tail}), concat('&', p))",
    ]
    piece = f"CASE {' '.join(branches)} ELSE concat('&', p) END"
    parts = f"split({text}, '&', -1)"
    decoded = f"concat({parts}[0], array_join(transform(slice({parts}, 2, greatest(size({parts}) - 1, 0)), p -> {piece}), ''))"
    return f"CASE WHEN instr({text}, '&') > 0 THEN {decoded} ELSE {text} END"


def strip_sql(text: str) -> str:
    return f"regexp_replace({text}, {raw(STRIP_PATTERN)}, '')"


def element_text_sql(inner_html: str) -> str:
    """SQL for an element's text from its inner HTML: tags dropped, references decoded, stripped."""
    return strip_sql(decode_references_sql(f"regexp_replace({inner_html}, {raw('(?s)<!--.*?-->|<[^>]*>')}, '')"))


def visible_sql(html: str) -> str:
    """SQL for the page with its comments and scripts emptied."""
    emptied = f"regexp_replace({html}, {raw(_HIDDEN)}, '$1<!---->$3')"
    return f"CASE WHEN {html} RLIKE {raw('(?i)<(?:!--|script|style)')} THEN {emptied} ELSE {html} END"


def price_text_sql(html: str) -> str:
    return f"regexp_extract({html}, {raw(PRICE_PATTERN)}, 1)"


def parse_price_sql(raw_text: str) -> str:
    """SQL for the price: stripped, ASCII spaces removed, ASCII digits that fit BIGINT; else NULL."""
    compact = f"replace({strip_sql(decode_references_sql(raw_text))}, ' ', '')"
    return f"CASE WHEN {compact} RLIKE {raw(DIGITS_PATTERN)} THEN try_cast({compact} AS BIGINT) END"


def description_sql(html: str) -> str:
    """SQL for what follows the start of the div that holds name and article number."""
    return f"regexp_extract({html}, {raw(DESCRIPTION_PATTERN)}, 1)"


def flat_element_sql(text: str) -> str:
    """SQL for the element that ``text`` begins with, if it holds no other of its name; else an empty text."""
    return f"regexp_extract({text}, {raw(_FLAT_PATTERN)}, 0)"


def element_sql(text: str, flat: str) -> str:
    """SQL for the element that ``text`` begins with, as a struct of its ``inner`` markup and what comes ``after`` it.

    ``flat`` is the column of :func:`flat_element_sql`. NULL if there is no element or it has no end.
    """
    start = f"regexp_extract({text}, {raw(_START_PATTERN)}, 0)"
    tag = f"'\\\\Q', regexp_extract({text}, {raw(_START_PATTERN)}, 1), '\\\\E[\\\\s/>]'"
    parts = f"split(substring({text}, length({start}) + 1), concat('(?i)(?=</?', {tag}, ')'))"
    depth = f"CASE WHEN p RLIKE concat('(?i)^</', {tag}) THEN -1 WHEN p RLIKE concat('(?i)^<', {tag}) THEN 1 ELSE 0 END"
    # Every part but the first begins with a tag of the element's name.
    counted = (
        "aggregate(parts, named_struct('depth', 1, 'seen', 0, 'end', 0), (s, p) -> named_struct("
        f"'depth', s.depth + {depth}, 'seen', s.seen + 1, "
        f"'end', CASE WHEN s.end = 0 AND s.depth + {depth} = 0 THEN s.seen + 1 ELSE s.end END))"
    )
    ended = (
        "named_struct('inner', array_join(slice(parts, 1, end - 1), ''), "
        f"'after', regexp_replace(array_join(slice(parts, end, size(parts)), ''), {raw('^</[^>]*+>')}, ''))"
    )
    nested = f"transform(transform(array({parts}), parts -> named_struct('parts', parts, 'end', {counted}.end)), e -> CASE WHEN e.end > 0 THEN {ended.replace('parts', 'e.parts').replace('end -', 'e.end -').replace(', end,', ', e.end,')} END)[0]"
    whole = f"named_struct('inner', regexp_extract({flat}, {raw(_FLAT_PATTERN)}, 2), 'after', substring({text}, length({flat}) + 1))"
    return f"CASE WHEN {flat} != '' THEN {whole} WHEN {start} != '' THEN {nested} END"
