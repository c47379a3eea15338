"""Brute-force reference implementations of the corpus operators."""

import re
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations
from pathlib import Path

from tokenizers import Tokenizer

Documents = Sequence[tuple[int | None, str | None]]

WHITESPACE = " \t\n\x0b\x0c\r"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_jaccard_pairs(
    docs: Documents, width: int, threshold: str
) -> tuple[list[set], list[tuple]]:
    """Compare all pairs and return the shingle sets and the index pairs of similar documents."""
    shingle_sets = []
    pairs = []
    min_similarity = Fraction(threshold)
    for _, text in docs:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and overlap >= min_similarity * (len(a) + len(b) - overlap):
            pairs.append((i, j))
    return shingle_sets, pairs


def find_jaccard_components(docs: Documents, width: int, threshold: str) -> list[tuple]:
    """Return `doc_id`, `n_shingles` and `component_id` for each document."""
    shingle_sets, pairs = find_jaccard_pairs(docs, width, threshold)
    labels = list(range(len(docs)))
    for i, j in pairs:
        old_label, new_label = labels[i], labels[j]
        labels = [new_label if label == old_label else label for label in labels]
    ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(docs, labels):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, len(shingles), min(ids_by_label[label], default=None))
        for (doc_id, _), shingles, label in zip(docs, shingle_sets, labels)
    ]


def remove_repeated_lines(
    docs: Documents, min_lines: int, min_words: int = 20, min_docs: int = 10
) -> list[tuple]:
    """Return `doc_id`, deduplicated `text` and `n_lines_removed`. Document IDs must be unique."""

    def iter_line_runs(text: str | None) -> Iterator[tuple[list[int], tuple[str, ...]]]:
        lines = [line.strip(WHITESPACE) for line in (text or "").split("\n")]
        nonblank_indices = [i for i, line in enumerate(lines) if line]
        for size in range(1, min_lines + 1):
            for start in range(len(nonblank_indices) - size + 1):
                indices = nonblank_indices[start : start + size]
                yield indices, tuple(lines[i] for i in indices)

    n_docs = Counter(
        run for _, text in set(docs) for run in {run for _, run in iter_line_runs(text)}
    )
    seen, result = set(), []
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        lines = (text or "").split("\n")
        removed = set()
        for indices, run in iter_line_runs(text):
            is_long = (
                len(run) == min_lines or len(split_words(" ".join(run))) >= min_words
            )
            if run in seen and (is_long or n_docs[run] >= min_docs):
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(run)
        cleaned = "\n".join(line for i, line in enumerate(lines) if i not in removed)
        result.append((doc_id, None if text is None else cleaned, len(removed)))
    return result


def compute_text_signals(text: str | None) -> tuple[int, ...]:
    """Return `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def without_repeated_substrings(docs: Documents, width: int) -> list[tuple]:
    """Return `doc_id`, `n_bytes`, the removed byte ranges and the remaining bytes per document."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        raw[i : i + width] for raw in texts for i in range(len(raw) - width + 1)
    )
    result = []
    for (doc_id, _), raw in zip(docs, texts):
        repeat_mask = bytearray(len(raw))
        for i in range(len(raw) - width + 1):
            if counts[raw[i : i + width]] > 1:
                repeat_mask[i : i + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        cleaned = bytes(
            byte for byte, is_repeated in zip(raw, repeat_mask) if not is_repeated
        )
        result.append((doc_id, len(raw), spans, cleaned))
    return result


def remove_repeated_passages(
    docs: Documents, min_bytes: int, min_words: int
) -> list[tuple]:
    """Extend each `without_repeated_substrings` row with word-level deduplication results.

    Append the byte ranges of repeated word n-grams and the bytes that remain after removing
    both the byte-level and word-level ranges.
    """
    texts = [(text or "").encode() for _, text in docs]
    doc_ngrams = [
        [b" ".join(words[i : i + min_words]) for i in range(len(words) - min_words + 1)]
        for words in map(bytes.split, texts)
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    result = []
    for row, raw, ngrams in zip(
        without_repeated_substrings(docs, min_bytes), texts, doc_ngrams
    ):
        words = list(re.finditer(rb"[^\x20\x09-\x0D]+", raw))
        repeat_mask = bytearray(len(words))
        for i, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                repeat_mask[i : i + min_words] = b"x" * min_words
        word_spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        passages = [
            (words[start].start(), words[end - 1].end()) for start, end in word_spans
        ]
        removed_offsets = {i for span in (*row[2], *passages) for i in range(*span)}
        cleaned = bytes(byte for i, byte in enumerate(raw) if i not in removed_offsets)
        result.append((*row, passages, cleaned))
    return result


def tokenize_into_pieces(
    docs: Documents, tokenizer_file: Path, capacity: int
) -> list[tuple]:
    """Tokenize each text in full and split it into pieces of at most `capacity` tokens.

    Return `doc_id`, `piece`, `start`, `length`, `ids_crc32` and `ids` for each piece.
    """
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    pieces = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            pieces.append((doc_id, piece_index, start, len(piece), checksum, piece))
    return pieces


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_pii_spans(text: str) -> list[dict]:
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, is_valid) in BASE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span["start"])
