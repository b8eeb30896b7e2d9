"""HTML tag parsing, the only page extraction step that has no Spark built-in.

Extracts a page's headings, paragraphs and list items. They are interpreted in Spark by
``tripmart.operators.extraction``.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from html import unescape
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

_LISTED_TAGS = frozenset({"h2", "h3", "h4", "strong", "p", "li"})
# The HTML elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+"""
# Splitting on markup is several times faster than the standard library's event parser.
_MARKUP = re.compile(
    rf"""<(?:
        (?:script(?=[\s/>]).*?(?:</script\s*>|\Z) | style(?=[\s/>]).*?(?:</style\s*>|\Z))
        | (/?[a-z][^\s/>]*+) ({_ATTRIBUTES}) (?:>|\Z)
        | !--.*?(?:-->|\Z)
        | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

_OUTLINE = pa.list_(
    pa.struct(
        {
            "tag": pa.string(),
            "id": pa.string(),
            "section": pa.int32(),
            "text": pa.string(),
        }
    )
)
_PAGE_BATCH_SIZE = 16


class _OpenTag:
    __slots__ = ("name", "first_text", "list_section", "child_section", "element")

    def __init__(self, name: str, first_text: int, list_section: int | None) -> None:
        self.name = name
        self.first_text = first_text
        self.list_section = list_section
        self.child_section = self.element = None


def _extract_id_attribute(attributes: str) -> str | None:
    for name, *values in _ATTRIBUTE.findall(attributes):
        if name.lower() == "id":
            return unescape("".join(values))
    return None


def _parse_outline(html: str) -> list[dict]:
    """Parse one page. Unclosed elements end with their parent; unmatched end tags are ignored."""
    elements = []
    text_nodes = []
    tag_stack = [_OpenTag("", 0, None)]
    open_counts = defaultdict(int)

    def close_tags_through(name: str) -> None:
        while True:
            node = tag_stack.pop()
            if node.element:
                node.element["text"] = " ".join(text_nodes[node.first_text :])
            open_counts[node.name] -= 1
            if node.name == name:
                return

    def open_tag(name: str, attributes: str) -> None:
        parent = tag_stack[-1]
        node = _OpenTag(name, len(text_nodes), parent.list_section)
        if name in _LISTED_TAGS:
            section_id = _extract_id_attribute(attributes) if name == "h2" else None
            if section_id is not None:
                parent.child_section = len(elements)
            section = parent.list_section if name == "li" else parent.child_section
            node.element = {"tag": name, "id": section_id, "section": section}
            elements.append(node.element)
        elif name in ("ul", "ol") and parent.child_section is not None:
            node.list_section = parent.child_section
        tag_stack.append(node)
        open_counts[name] += 1

    parts = _MARKUP.split(html)
    for tag, attributes, text in zip(parts[1::3], parts[2::3], parts[3::3]):
        if tag and (tag := tag.lower()) not in _VOID_TAGS:
            if tag[0] != "/":
                open_tag(tag, attributes)
                if attributes and (
                    attributes == "/" or attributes.endswith((" /", '"/', "'/"))
                ):
                    close_tags_through(tag)
            elif open_counts[tag[1:]]:
                close_tags_through(tag[1:])
        if text := (unescape(text) if "&" in text else text).strip():
            text_nodes.append(text)
    close_tags_through("")
    return elements


def _parse_outlines(pages: pa.Array) -> pa.Array:
    outlines = (_parse_outline(page.as_py() or "") for page in pages)
    chunks = [
        pa.array(batch, _OUTLINE) for batch in batched(outlines, _PAGE_BATCH_SIZE)
    ]
    return pa.chunked_array(chunks, _OUTLINE).combine_chunks()


def html_outline(html: Column | str) -> Column:
    """Extract the ``h2``, ``h3``, ``h4``, ``strong``, ``p`` and ``li`` elements in document order.

    Each element has a ``tag``, its ``text`` (the stripped text nodes joined by spaces) and, for an
    ``h2``, its ``id``. ``section`` is the index of the nearest sibling ``h2`` with an id at or
    before the element; a list item inherits the section of its list.
    """
    return arrow_udf(_parse_outlines, from_arrow_type(_OUTLINE))(html)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
