"""Brute-force, pure-Python reference implementations of logic that SQL cannot express."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import date, datetime
from html.parser import HTMLParser

_LABELS = {"location(s)", "route", "formation", "dispersal", "miscellaneous"}


@dataclass
class Node:
    tag: str
    id: str | None = None
    children: list[Node | str] = field(default_factory=list)

    @property
    def elements(self) -> list[Node]:
        return [child for child in self.children if isinstance(child, Node)]

    def walk(self, tag: str | None = None) -> Iterator[Node]:
        if tag in (None, self.tag):
            yield self
        for child in self.elements:
            yield from child.walk(tag)

    @property
    def text(self) -> str:
        parts = (
            part.strip() if isinstance(part, str) else part.text
            for part in self.children
        )
        return " ".join(filter(None, parts))


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.path = [Node("")]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs).get("id") if tag == "h2" else None)
        self.path[-1].children.append(node)
        if tag not in ("br", "hr", "img", "meta"):
            self.path.append(node)

    def handle_endtag(self, tag):
        self.handle_comment("")
        if any(node.tag == tag for node in self.path):
            while self.path.pop().tag != tag:
                pass

    def handle_comment(self, data):
        self.path[-1].children.append(Node("comment"))

    def handle_data(self, data):
        siblings = self.path[-1].children
        if self.path[-1].tag not in ("script", "style"):
            previous_text = (
                siblings.pop() if siblings and isinstance(siblings[-1], str) else ""
            )
            siblings.append(previous_text + data)


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.path[0]


def extract_dates(text: str) -> list[date]:
    dates = []
    for word, day, year in re.findall(
        r"([a-z]+)\s+(\d\d?)(?:[a-z]{2})?,?\s+(\d{4})", text.lower()
    ):
        for start in range(len(word)):
            try:
                dates.append(
                    datetime.strptime(f"{word[start:]} {day} {year}", "%B %d %Y").date()
                )
            except ValueError:
                continue
    return dates


def parse_street_segment(text: str) -> tuple[str, str | None, str | None]:
    for between_match in re.finditer(r"(?i)(?<=\s)between(?=\s)", text):
        for and_match in re.finditer(r"(?i)(?<=\s)and(?=\s)", text):
            from_street = text[between_match.end() : and_match.start()]
            parts = (
                text[: between_match.start()],
                from_street,
                text[and_match.end() :],
            )
            names = tuple(part.strip() for part in parts)
            if all(name and "\n" not in name for name in names):
                return names
    return text, None, None


def extract_entries(document: Node) -> list[dict]:
    """Extract a page's advisory entries by scanning each element's children in document order."""
    entries = {}
    for parent in document.walk():
        context: dict = {}
        for node in parent.elements:
            text = node.text
            if node.id is not None:
                context = {"section_id": node.id, "section_name": text}
                context |= {"entry_type": "construction"}
            elif node.tag in ("ul", "ol") and "location_name" in context:
                for item in node.walk("li"):
                    if item.text and (
                        context["detail_label"] or parse_street_segment(item.text)[1]
                    ):
                        entries[id(item)] = context | {
                            "advisory_text": item.text,
                            "tag": "li",
                        }
            elif not context or not text or text.startswith("*Note"):
                continue
            elif node.tag == "p" and "location_name" in context:
                paragraph = {"advisory_text": text, "tag": "p", "detail_label": None}
                entries[id(node)] = context | paragraph
            elif node.tag in ("h3", "h4") or (
                node.tag == "strong" and len(text) <= 150
            ):
                context = context | _parse_heading_context(node.tag, text)
    return [entries[id(node)] for node in document.walk() if id(node) in entries]


def _parse_heading_context(tag: str, text: str) -> dict:
    if re.fullmatch(r"festivals?,?\s*parades and events", text.lower()):
        return {"entry_type": "event"}
    if tag == "strong" and text.endswith(":") and text[:-1].strip().lower() in _LABELS:
        return {"detail_label": text[:-1].strip()}
    return {"location_name": text, "detail_label": None}


def extract_advisory_week(document: Node) -> tuple[str, date | None, date | None]:
    headings = (node.text for node in document.walk("h2"))
    text = next(
        (text for text in headings if "Weekly Traffic Advisory for" in text), ""
    )
    return text, *(extract_dates(text) + [None, None])[:2]


def build_raw_log(pages: Iterable[dict]) -> list[dict]:
    """Build full raw log rows, keeping the earliest scraped entry for each ``advisory_sk``."""
    rows_by_key: dict[str, dict] = {}
    for page in sorted(
        pages, key=lambda page: (page["scraped_at_iso"], page["page_id"])
    ):
        document = parse_html(page["html"])
        week_text, week_start, week_end = extract_advisory_week(document)
        for entry in extract_entries(document):
            row, text = page | entry, entry["advisory_text"]
            mentioned_dates = extract_dates(text) if entry["tag"] == "p" else []
            streets = (
                parse_street_segment(text)
                if entry["tag"] == "li"
                else (None, None, None)
            )
            date_fields = {
                "date_first_mentioned": mentioned_dates[0] if mentioned_dates else None,
                "date_last_mentioned": mentioned_dates[-1] if mentioned_dates else None,
                "advisory_week_start": week_start,
                "advisory_week_end": week_end,
            }
            key_parts = [row["scrape_date"], row["section_id"], row["location_name"]]
            natural_key = "|".join([*key_parts, row["detail_label"] or "~", text])
            row |= {name: day and day.isoformat() for name, day in date_fields.items()}
            row |= dict(zip(("street_name", "from_street", "to_street"), streets))
            row |= {
                "n_dates_mentioned": len(mentioned_dates),
                "advisory_week_text": week_text,
            }
            row["advisory_sk"] = hashlib.sha256(natural_key.encode()).hexdigest()
            rows_by_key.setdefault(
                row["advisory_sk"], row | {"entry_id": len(rows_by_key)}
            )
    return list(rows_by_key.values())


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
