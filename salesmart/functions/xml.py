"""Parse XML string columns with Spark's ``from_xml``, once per document.

Elements are matched by exact local name, ignoring namespaces. Each is parsed as an array of structs,
so repeated elements and mixed content need no special handling: ``#text`` holds an element's direct
text nodes, ``@Name`` its ``Name`` attribute, and ``Name`` its child elements of that name.
XML names cannot start with ``#`` or ``@``, so these fields never collide with names in a document.
"""

import re
from collections import defaultdict
from collections.abc import Iterable

# Parsing inside a wrapper element exposes the root's name and any content outside the root.
_WRAPPER_TAG = "salesmart.envelope"
_QUOTED = r'(?:"[^"]*+"|\x27[^\x27]*+\x27)'
_COMMENT = "<!--(?:[^-]++|-[^-])*+-->"
_XML_MISC = r"(?>\s+|<!--.*?-->|<\?(?!(?i)xml\b).*?\?>)*+"
_DECLARATION = (
    rf"<\?xml\s+version\s*=\s*{_QUOTED}(\s+encoding\s*=\s*{_QUOTED})?"
    rf"(\s+standalone\s*=\s*(?=.(?:yes|no)\W){_QUOTED})?\s*\?>"
)
_DOCTYPE = rf"{_XML_MISC}<!DOCTYPE\s(?>{_QUOTED}|[^>\[])*+(\[(?><!--.*?-->|{_QUOTED}|[^\]])*+\]\s*)?>"
_PROLOG = rf"(?s)\A(?!<\w)\x{{FEFF}}?({_DECLARATION})?({_DOCTYPE})?"

# Once wrapped, a reference or CDATA section outside the root would pass as whitespace. _INVALID_END matches reversed text.
_INVALID_START = rf"(?s)\A{_XML_MISC}(?:&|<!\[)"
_INVALID_END = r"(?s)\A(?>\s+|>--.*?--!<|>\?.*?\?<)*+(?:;|>\]\])"

_ENTITY = rf"<!ENTITY\s+([^\s%]++)\s+({_QUOTED})"
# Entity expansion limit in characters. As in other XML parsers, documents that would exceed it are rejected.
_MAX_EXPANSION = 2**23

# from_xml drops whitespace-only text nodes, so they are tagged with this Unicode noncharacter to preserve them.
_WHITESPACE_SENTINEL = "\ufdd0"
_BLANK_TEXT = r"[>\[](?=[\s&])(?<=>|<!\[CDATA\[)(?=(?:\s|&#0*(?:9|10|13|32);|&#x0*(?:[9aAdD]|20);)++(?:<|\]\]>))"

_OPTIONS = (
    "map('ignoreNamespace', 'true', 'ignoreSurroundingSpaces', 'false', 'valueTag', '#text', 'attributePrefix', '@', "
    "'wildcardColName', '#others', 'columnNameOfCorruptRecord', '#unreadable')"
)


def parse_sql(document: str, root: str, paths: Iterable[str]) -> str:
    """Return SQL that parses a document, pruned to the given ``Child/Grandchild`` or ``Child/@Attribute`` paths."""
    paths = list(paths)
    body = f"regexp_replace({document}, r'{_PROLOG}', '')"
    is_bare_element = (
        rf"(left({document}, 2) RLIKE r'<\w' AND right({document}, 2) RLIKE r'[\w/]>')"
    )
    has_invalid_boundary = f"NOT {is_bare_element} AND ({body} RLIKE r'{_INVALID_START}' OR reverse({document}) RLIKE r'{_INVALID_END}')"
    normalized = _normalize_body_sql(
        _expand_entities_sql(document, body), [root, *paths]
    )
    preprocessed = f"if({has_invalid_boundary}, '<', regexp_replace({normalized}, r'{_BLANK_TEXT}', '$0{_WHITESPACE_SENTINEL}'))"
    schema = f"`{root}` {_elements_type(paths)}, `#text` array<string>, `#others` array<string>, `#unreadable` string"
    return f"from_xml('<{_WRAPPER_TAG}>' || {preprocessed} || '</{_WRAPPER_TAG}>', '{schema}', {_OPTIONS})"


def _expand_entities_sql(document: str, body: str) -> str:
    """Return SQL that expands the DOCTYPE's internal entities in the body. External entities are never resolved."""
    declarations = f"regexp_extract_all(regexp_extract({document}, r'{_PROLOG}', 0), r'{_ENTITY}', 0)"
    reference = f"'&' || regexp_extract(entity, r'{_ENTITY}', 1) || ';'"
    value = f"regexp_extract(regexp_extract(entity, r'{_ENTITY}', 2), '(?s).(.*).', 1)"
    expansion_size = f"(length(xml) - length(replace(xml, {reference}))) / length({reference}) * length({value})"
    expand_lambda = f"(xml, entity) -> if(length(xml) + {expansion_size} > {_MAX_EXPANSION}, xml, replace(xml, {reference}, {value}))"
    # Entities can reference earlier or later declarations, so expand in both directions.
    expansion_order = f"concat({declarations}, reverse({declarations}))"
    return f"if(contains({document}, '<!ENTITY'), aggregate({expansion_order}, {body}, {expand_lambda}), {body})"


def _normalize_body_sql(body: str, paths: list[str]) -> str:
    """Return SQL that strips comments, which would split text nodes, and masks case variants of requested names.

    Case sensitivity in ``from_xml`` depends on the session config, so variant names are doubled to prevent a match.
    """
    requested = {
        name.removesuffix("[1]") for path in paths for name in path.split("/") if name
    }
    elements = {name for name in requested if not name.startswith("@")}
    attribute_suffix = rf"\s*=\s*{_QUOTED}(?:\s+[^\s=<>]++\s*=\s*{_QUOTED})*+\s*/?>"
    for names, prefix, suffix in (
        (elements, "</?+", r"[\s/>]"),
        (requested - elements, r"\s", attribute_suffix),
    ):
        if name_pattern := "|".join(
            re.escape(name.lstrip("@")) for name in sorted(names)
        ):
            case_variant = rf"{prefix}(?:[\w.-]++:)?+(?!(?:{name_pattern}){suffix})((?i:{name_pattern}))(?={suffix})"
            body = rf"regexp_replace({body}, r'(?s){_COMMENT}|(<!\[CDATA\[.*?\]\]>|{case_variant})', '$1$2')"
    return body


def _elements_type(paths: Iterable[str]) -> str:
    subpaths_by_name = defaultdict(list)
    for path in filter(None, paths):
        name, _, rest = path.partition("/")
        subpaths_by_name[name.removesuffix("[1]")].append(rest)
    fields = [
        (
            f"`{name}` string"
            if name.startswith("@")
            else f"`{name}` {_elements_type(rest)}"
        )
        for name, rest in subpaths_by_name.items()
    ]
    return f"array<struct<{', '.join(['`#text` array<string>', *fields])}>>"


def well_formed_sql(parsed: str, root: str) -> str:
    """Return a SQL predicate for whether the input was a single well-formed document, with any root name."""
    root_count = f"coalesce(array_size({parsed}.`{root}`), 0) + coalesce(array_size({parsed}.`#others`), 0)"
    has_text_outside_root = (
        rf"concat_ws('', {parsed}.`#text`) RLIKE r'[^\s{_WHITESPACE_SENTINEL}]'"
    )
    return f"({parsed}.`#unreadable` IS NULL AND {root_count} = 1 AND NOT {has_text_outside_root})"


def root_sql(parsed: str, root: str) -> str:
    """Return SQL for the root as a one-element array; null if the document is malformed or has a different root."""
    return f"CASE WHEN {well_formed_sql(parsed, root)} THEN {parsed}.`{root}` END"


def children_sql(elements: str, name: str) -> str:
    """Return SQL for the child elements with the given name, in document order; ``Name[1]`` keeps only the first."""
    children = f"flatten(array_compact(({elements}).`{name.removesuffix('[1]')}`))"
    return f"slice({children}, 1, 1)" if name.endswith("[1]") else children


def texts_sql(elements: str, path: str) -> str:
    """Return SQL for the attribute values at ``path``, or the first text node of each matching element that has one."""
    for name in filter(None, path.split("/")):
        if name.startswith("@"):
            return f"array_compact(({elements}).`{name}`)"
        elements = children_sql(elements, name)
    text_nodes = f"transform(({elements}).`#text`, pieces -> replace(get(pieces, 0), '{_WHITESPACE_SENTINEL}'))"
    return f"filter({text_nodes}, piece -> piece != '')"


def first_text_sql(elements: str, path: str) -> str:
    """Return SQL for the first ``texts_sql`` value. The first element nearly always has it, so it is tried as a fast path."""
    first_match = f"get({elements}, 0)"
    for name in filter(None, path.replace("[1]", "").split("/")):
        first_match = (
            f"{first_match}.`{name}`"
            if name.startswith("@")
            else f"get({first_match}.`{name}`, 0)"
        )
    if "@" not in path:
        first_match = f"nullif(replace(get({first_match}.`#text`, 0), '{_WHITESPACE_SENTINEL}'), '')"
    return f"coalesce({first_match}, get({texts_sql(elements, path)}, 0))"
