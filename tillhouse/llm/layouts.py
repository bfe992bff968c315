"""Executor-side steps of ``extract_main_text``: parse pages, align their layouts, and apply slot classifications.

A page's layout is the wrapper induced from that page alone, and contains no text. Its slots are indexed in document
order by ``place``. It is serialised as an ``outline``: nested JSON lists of label, link flag and children.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
import zstandard

from tillhouse.llm.dom import Node
from tillhouse.llm.wrappers import Slot, extract_main_text, parse_page, match_trees

# One distinct text at one slot position in a page. ``opens`` flags the first block at each position.
_BLOCK_TYPE = pa.struct(
    {
        "place": pa.int32(),
        "text": pa.int64(),
        "length": pa.int32(),
        "chars": pa.int32(),
        "linked": pa.int32(),
        "opens": pa.bool_(),
    }
)
PARSED_PAGE_TYPE = pa.struct(
    {
        "page": pa.int64(),
        "layout": pa.binary(),
        "outline": pa.string(),
        "labels": pa.list_(pa.string()),
        "blocks": pa.list_(_BLOCK_TYPE),
        "own_chars": pa.int64(),
        "tree": pa.binary(),
    }
)
ALIGNED_SLOT_TYPE = pa.struct(
    {
        "layout": pa.binary(),
        "place": pa.int32(),
        "slot": pa.binary(),
        "above": pa.list_(pa.binary()),
        "in_headline": pa.bool_(),
    }
)
_BATCH_SIZE = 256


class SlotClassification(NamedTuple):
    """Statistics and flags for one slot across all pages of a host. ``constants`` holds text fingerprints."""

    pages: int
    varying_chars: int
    is_template: bool
    is_links: bool
    has_headline: bool
    constants: frozenset[int]

    def is_constant(self, text: str) -> bool:
        return bool(self.constants) and _fingerprint(text) in self.constants


def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``html`` with the ``PARSED_PAGE_TYPE`` columns. Identical trees get the same ``page`` fingerprint."""
    compressor = zstandard.ZstdCompressor()
    for batch in _slice_batches(batches):
        pages = list(zip(batch["host"].to_pylist(), batch["html"].to_pylist()))
        parsed = {page: _parse_page(*page, compressor) for page in set(pages)}
        columns = pa.array([parsed[page] for page in pages], PARSED_PAGE_TYPE).flatten()
        batch = batch.drop_columns("html")
        yield pa.record_batch(
            [*batch.columns, *columns], [*batch.column_names, *PARSED_PAGE_TYPE.names]
        )


def merge_outlines(rows: pa.Table) -> pa.Table:
    """Align and merge a group's outlines, excluding each one's ``own_labels`` because they cannot match another's."""
    rows = rows.sort_by("outline")
    wrapper = Slot(Node("body"))
    for outline, own_labels in zip(
        rows["outline"].to_pylist(), rows["own_labels"].to_pylist()
    ):
        wrapper.absorb(
            [_slot_from_outline(json.loads(outline), frozenset(own_labels or ()))], {}
        )
    merged = rows.select(["host", "groups", "parts", "group"]).slice(0, 1)
    return merged.append_column(
        "outline", pa.array([_encode_json(_slot_to_outline(wrapper))])
    )


def place_layouts(layouts: pa.Table, wrappers: pa.Table) -> pa.Table:
    """Map each position in each layout to its ``slot`` in the host's wrapper and that slot's ancestors (``above``)."""
    aligned_rows = []
    wrapper = _slot_from_outline(json.loads(wrappers["outline"][0].as_py()))
    root_id = _digest(wrappers["host"][0].as_py())
    for layout_id, outline in zip(
        layouts["layout"].to_pylist(), layouts["outline"].to_pylist()
    ):
        slots = _align_slots(
            _slot_from_outline(json.loads(outline)),
            wrapper,
            [root_id],
            False,
            layout_id,
        )
        aligned_rows += [
            (layout_id, position, *slot) for position, slot in enumerate(slots)
        ]
    return pa.table(
        pa.array(aligned_rows, ALIGNED_SLOT_TYPE).flatten(), ALIGNED_SLOT_TYPE.names
    )


def apply_verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each page's ``tree`` and slot classifications (``verdicts``) with its extracted main ``text``."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in _slice_batches(batches):
        encoded, texts = batch["verdicts"].dictionary_encode(), []
        classifications = [
            [
                SlotClassification(
                    **fields | {"constants": frozenset(fields["constants"])}
                )
                for fields in json.loads(payload)
            ]
            for payload in encoded.dictionary.to_pylist()
        ]
        for tree, index in zip(batch["tree"].to_pylist(), encoded.indices.to_pylist()):
            slot_by_node: dict[Node, SlotClassification] = {}
            page = _deserialize_node(
                json.loads(decompressor.decompress(tree)),
                classifications[index],
                slot_by_node,
            )
            texts.append(extract_main_text(page, slot_by_node))
        yield batch.drop_columns(["tree", "verdicts"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), _BATCH_SIZE)
    )


def _parse_page(
    host: str, html: str | None, compressor: zstandard.ZstdCompressor
) -> tuple:
    page = parse_page(html)
    layout, slot_by_node = Slot(page), {}
    layout.absorb([page], slot_by_node)
    positions = {slot: position for position, slot in enumerate(_walk_slots(layout))}

    blocks: dict[tuple[int, str], list] = {}
    seen_positions = set()
    for node in page.blocks():
        position = positions[slot_by_node[node]]
        block = blocks.setdefault(
            (position, node.text), [0, 0, position not in seen_positions]
        )
        block[0] += len(node.text)
        block[1] += node.linked
        seen_positions.add(position)

    def to_list(node: Node) -> list:
        return [
            node.tag,
            node.names,
            node.text,
            node.linked,
            positions[slot_by_node[node]],
            [*map(to_list, node.children)],
        ]

    outline = _encode_json(_slot_to_outline(layout))
    tree = _encode_json(to_list(page))
    return (
        _fingerprint(tree),
        _digest(f"{host} {outline}"),
        outline,
        sorted({slot.label for slot in positions}),
        [
            (position, _fingerprint(text), len(text), *block)
            for (position, text), block in blocks.items()
        ],
        sum(map(len, {text for _, text in blocks})),
        compressor.compress(tree.encode()),
    )


def _align_slots(
    slot: Slot,
    wrapper_slot: Slot | None,
    path: list[bytes],
    in_headline: bool,
    layout_id: bytes,
) -> Iterator[tuple]:
    """Yield each slot's id, ancestor ids and headline flag in pre-order.

    Ids are derived from the slot's path in the wrapper. Unmatched slots get an id specific to their layout.
    """
    yield path[-1], path[:-1], in_headline
    matches = (
        match_trees(wrapper_slot.children, slot.children)[1] if wrapper_slot else {}
    )
    for index, child in enumerate(slot.children):
        match_index = matches.get(index)
        child_id = _digest(
            f"{path[-1].hex()} {(layout_id.hex(), index) if match_index is None else match_index}"
        )
        wrapper_child = (
            None if match_index is None else wrapper_slot.children[match_index]
        )
        yield from _align_slots(
            child, wrapper_child, [*path, child_id], slot.tag == "h1", layout_id
        )


def _walk_slots(slot: Slot) -> Iterator[Slot]:
    yield slot
    for child in slot.children:
        yield from _walk_slots(child)


def _slot_to_outline(slot: Slot) -> list:
    return [slot.label, slot.began_as_link, [*map(_slot_to_outline, slot.children)]]


def _slot_from_outline(
    outline: list, excluded_labels: frozenset[str] = frozenset()
) -> Slot:
    label, is_link, children = outline
    tag, *names = label.split(" ")
    slot = Slot(Node(tag, tuple(names)))
    slot.began_as_link = is_link
    slot.children = [
        _slot_from_outline(child, excluded_labels)
        for child in children
        if child[0] not in excluded_labels
    ]
    return slot


def _deserialize_node(
    fields: list,
    classifications: list[SlotClassification],
    slot_by_node: dict[Node, SlotClassification],
) -> Node:
    tag, names, text, link_chars, position, children = fields
    node = Node(tag, tuple(names), text, link_chars)
    node.children = [
        _deserialize_node(child, classifications, slot_by_node) for child in children
    ]
    slot_by_node[node] = classifications[position]
    return node


_encode_json = json.JSONEncoder(
    ensure_ascii=False, check_circular=False, separators=(",", ":")
).encode


def _fingerprint(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def _digest(text: str) -> bytes:
    return xxhash.xxh3_128_digest(text.encode())
