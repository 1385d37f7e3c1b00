"""License detection by TF-IDF cosine similarity to templates, with directory-level inheritance.

The full text is scanned, since a notice may be a header, a footer or the entire file. A *passage*
is a span in which template bigrams occur close together; comment markers and line breaks are
ignored. Passages and templates are sparse TF-IDF vectors of unigrams and bigrams, compared in one
sparse matrix product. IDF is computed from the templates only, so terms used by fewer licenses
weigh more, and a file's result does not depend on the other files in the scan.
"""

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    try_element_at,
    when,
)

from courtledger.llm import arrays
from courtledger.llm.frames import stored, text_or_empty
from courtledger.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from courtledger.llm.words import ALPHANUMERIC, Words, split_words, slice_text_batches
from courtledger.operators.groups import join_back

# The license inherited from a license file that matches no template.
UNRECOGNISED_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][a-z0-9.-]+)?(\.(txt|md|rst|lesser|lib))?$"
)
_MAX_GAP_WORDS = 6
_MIN_WORD_PAIRS = 2
_MAX_TEMPLATE_BYTES = 32 * 2**20
_SENTENCE_BREAK_PATTERN = re.compile(rb"[.;]\s|\n")
_SPAN_BATCH_SIZE = 1000


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.7,
) -> DataFrame:
    """Detect the `license` of each file, given `doc_id`, `repository`, `path` and `text` columns.

    A file's own notices take precedence (`origin` is `own`). A file with none inherits from the
    license files in the nearest directory at or above it that has any (`inherited`), reported as
    `license_directory`. Multiple licenses are joined with AND, and a license file that matches no
    template contributes `UNRECOGNISED_LICENSE`. Otherwise the license is null (`none`). `cosine` is
    the minimum similarity across the file's own licenses, or across the inherited ones.

    Null or empty text has no notice. Files without a repository or path neither inherit nor
    propagate a license. Duplicate rows each get the same result.
    """
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    has_location = col("repository").isNotNull() & (size(path_parts) > 0)
    matched = stored(
        match_templates(
            files, ["doc_id", "repository", "path"], templates, min_cosine
        ).withColumns(
            {
                "folder": when(
                    has_location, F.slice(path_parts, 1, size(path_parts) - 1)
                ),
                "governs": has_location
                & try_element_at(path_parts, lit(-1)).rlike(_LICENSE_FILE_PATTERN),
            }
        )
    )
    has_own = col("license").isNotNull()
    has_inherited = col("nearest").isNotNull()
    return join_back(
        matched, _resolve_inherited_licenses(matched), ["repository", "folder"], "left"
    ).select(
        "doc_id",
        "repository",
        "path",
        coalesce("license", "nearest.license").alias("license"),
        when(has_own, "own")
        .when(has_inherited, "inherited")
        .otherwise("none")
        .alias("origin"),
        coalesce("cosine", "nearest.cosine").alias("cosine"),
        when(~has_own, col("nearest.directory")).alias("license_directory"),
    )


def match_templates(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.7,
) -> DataFrame:
    """Return each row's `keys` with the `license` and `cosine` of its notices, or nulls if none.

    `templates` holds (license, text) pairs, at most 32 MiB in total. A passage matches its most
    similar template if the similarity is at least `min_cosine`; ties go to the earlier template.
    Adjacent notices are matched separately. `licenses` lists the distinct matched licenses, with
    "All rights reserved" included only if nothing else matches, and `license` joins them with AND.
    Each license takes the cosine of its match with the largest dot product, and `cosine` is the
    minimum of those.
    """
    if not 0 < sum(len(text.encode()) for _, text in templates) <= _MAX_TEMPLATE_BYTES:
        raise ValueError("Give some templates, and at most 32 MiB of them.")
    texts = docs.select(*keys, text_or_empty().alias("text"))
    result_ddl = "license string, cosine double, licenses array<string>"
    schema = f"{docs.select(*keys).schema.toDDL()}, {result_ddl}"
    return texts.mapInArrow(
        partial(_match_batches, _TemplateIndex.of(templates), min_cosine), schema
    )


def _resolve_inherited_licenses(matched: DataFrame) -> DataFrame:
    """Resolve each folder's license from the nearest license files at or above it."""
    license_lists = collect_set(coalesce("licenses", array(lit(UNRECOGNISED_LICENSE))))
    licenses = sort_array(array_distinct(flatten(license_lists)))
    directory_licenses = (
        matched.where("governs")
        .groupBy("repository", array_join("folder", "/").alias("directory"))
        .agg(
            array_join(licenses, " AND ").alias("license"),
            F.min("cosine").alias("cosine"),
        )
    )
    folders = (
        matched.where("folder IS NOT NULL").select("repository", "folder").distinct()
    )
    depths = folders.withColumn("depth", explode(sequence(lit(0), size("folder"))))
    ancestors = depths.withColumn(
        "directory", array_join(F.slice("folder", 1, "depth"), "/")
    )
    return (
        join_back(ancestors, directory_licenses, ["repository", "directory"])
        .groupBy("repository", "folder")
        .agg(F.max(struct("depth", "directory", "license", "cosine")).alias("nearest"))
    )


def _compute_term_frequencies(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse vector entries as arrays of passage id, term hash and sublinear frequency."""
    bigram_counts = np.maximum(lengths - 1, 0)
    unigrams = hashes[arrays.concat_ranges(starts, lengths)]
    bigrams = arrays.window_hashes(
        hashes, arrays.concat_ranges(starts, bigram_counts), 2
    )
    codes, terms = pd.factorize(np.concatenate((unigrams, bigrams)))
    passages = np.concatenate(
        (arrays.parent_indices(lengths), arrays.parent_indices(bigram_counts))
    )
    passage_ids, term_ids, counts = arrays.count_pairs(passages, codes)
    return passage_ids, terms[term_ids], 1 + np.log(counts)


class _TemplateMatch(NamedTuple):
    license: str
    cosine: float
    dot: float


@dataclass(frozen=True)
class _TemplateIndex:
    """Inverted index of L2-normalised template vectors. Postings of `terms[t]` start at `offsets[t]`.

    `openings` holds each template's first bigram, and `most_words` is the maximum template length.
    """

    licenses: np.ndarray
    terms: pd.Index
    idf: np.ndarray
    offsets: np.ndarray
    templates: np.ndarray
    weights: np.ndarray
    openings: np.ndarray
    most_words: int

    @classmethod
    def of(cls, templates: Sequence[tuple[str, str]]) -> Self:
        licenses, texts = zip(*templates)
        words = split_words(pa.array(texts), ALPHANUMERIC)
        template_ids, hashes, tf = _compute_term_frequencies(
            words.hashes(), words.offsets[:-1], words.counts()
        )
        term_ids, terms = pd.factorize(hashes)
        license_names, license_ids = np.unique(licenses, return_inverse=True)
        idf = 1 + np.log(
            len(license_names)
            / np.bincount(arrays.count_pairs(term_ids, license_ids[template_ids])[0])
        )

        weights = tf * idf[term_ids]
        weights /= np.sqrt(np.bincount(template_ids, weights**2))[template_ids]
        order = np.argsort(term_ids)
        offsets = arrays.lengths_to_offsets(np.bincount(term_ids))
        postings = offsets, template_ids[order], weights[order]
        first_bigrams = arrays.window_hashes(
            words.hashes(), words.offsets[:-1][words.counts() > 1], 2
        )
        max_words = int(words.counts().max())
        return cls(
            license_names[license_ids],
            pd.Index(terms),
            idf,
            *postings,
            first_bigrams,
            max_words,
        )

    def passages(
        self, hashes: np.ndarray, row_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and length, in words, of each run of nearby template bigrams."""
        bigram_starts = np.flatnonzero(row_indices[1:] == row_indices[:-1])
        hits = bigram_starts[
            self.terms.get_indexer(arrays.window_hashes(hashes, bigram_starts, 2)) >= 0
        ]
        exceeds_gap = np.diff(hits, prepend=0) > _MAX_GAP_WORDS + 2
        run_starts = np.flatnonzero(
            arrays.run_start_mask(row_indices[hits]) | exceeds_gap
        )
        counts = np.diff(run_starts, append=len(hits))
        run_starts = run_starts[counts >= _MIN_WORD_PAIRS]
        counts = counts[counts >= _MIN_WORD_PAIRS]
        return hits[run_starts], hits[run_starts + counts - 1] - hits[run_starts] + 2

    def products(
        self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return passage id, template id, cosine and dot product for each pair that shares a term."""
        passage_ids, terms, tf = _compute_term_frequencies(hashes, starts, lengths)
        terms = self.terms.get_indexer(terms)
        weights = tf * np.where(terms >= 0, self.idf[terms], 1)
        norms = np.sqrt(np.bincount(passage_ids, weights**2))

        counts = np.where(terms >= 0, np.diff(self.offsets)[terms], 0)
        entries = arrays.parent_indices(counts)
        postings = arrays.concat_ranges(self.offsets[terms], counts)
        pair_ids, pair_keys = pd.factorize(
            passage_ids[entries] << 32 | self.templates[postings]
        )
        dots = np.bincount(pair_ids, weights[entries] * self.weights[postings])
        return (
            pair_keys >> 32,
            pair_keys & 0xFFFFFFFF,
            np.round(dots / norms[pair_keys >> 32], 9),
            dots,
        )

    def matches(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        min_cosine: float,
    ) -> dict[int, _TemplateMatch]:
        """Return each passage's best template match, omitting those below `min_cosine`."""
        passage_ids, template_ids, cosines, dots = self.products(
            hashes, starts, lengths
        )
        best = np.flatnonzero(cosines >= min_cosine)
        best = best[np.lexsort((template_ids[best], -cosines[best], passage_ids[best]))]
        best = best[arrays.run_start_mask(passage_ids[best])]
        fields = self.licenses[template_ids[best]], cosines[best], dots[best].round(9)
        return dict(
            zip(
                passage_ids[best].tolist(),
                map(_TemplateMatch, *(field.tolist() for field in fields)),
            )
        )

    def seams(
        self, words: Words, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> dict[int, list[int]]:
        """Return the word indices at which another notice may start, keyed by passage.

        A boundary is a line or sentence break that is followed by a template's first bigram, or
        that is spanned by a bigram found in no template.
        """
        bigram_starts = arrays.concat_ranges(starts, lengths - 1)
        passage_ids = arrays.parent_indices(lengths - 1)
        bigrams = arrays.window_hashes(hashes, bigram_starts, 2)
        is_candidate = (self.terms.get_indexer(bigrams) < 0) | np.roll(
            np.isin(bigrams, self.openings), -1
        )
        is_candidate &= bigram_starts + 2 < (starts + lengths)[passage_ids]
        boundaries = defaultdict(list)
        for passage_id, word_idx in zip(
            passage_ids[is_candidate].tolist(), bigram_starts[is_candidate].tolist()
        ):
            if _SENTENCE_BREAK_PATTERN.search(
                words.data, words.ends[word_idx], words.starts[word_idx + 1]
            ):
                boundaries[passage_id].append(word_idx + 1)
        return boundaries

    def notices(
        self, hashes: np.ndarray, boundaries: list[int], min_cosine: float
    ) -> list[_TemplateMatch]:
        """Select the best non-overlapping matches among notice-sized spans between `boundaries`."""
        spans = [
            (start, end)
            for i, start in enumerate(boundaries)
            for end in boundaries[
                i + 1 : max(bisect(boundaries, start + 2 * self.most_words), i + 2)
            ]
        ]
        matches_by_end = defaultdict(list)
        for batch_start in range(0, len(spans), _SPAN_BATCH_SIZE):
            starts, ends = np.array(
                spans[batch_start : batch_start + _SPAN_BATCH_SIZE]
            ).T
            for span_idx, match in self.matches(
                hashes, starts, ends - starts, min_cosine
            ).items():
                matches_by_end[ends[span_idx]].append((starts[span_idx], match))
        # Weighted interval scheduling: maximise similarity-weighted word coverage up to each boundary.
        best = {boundaries[0]: (0, [])}
        for previous, boundary in pairwise(boundaries):
            best[boundary] = best[previous]
            for start, match in matches_by_end[boundary]:
                score = best[start][0] + (boundary - start) * match.cosine**4
                if score > best[boundary][0]:
                    best[boundary] = score, [*best[start][1], match]
        return best[boundaries[-1]][1]


def _combine_license_matches(
    matches: list[_TemplateMatch],
) -> tuple[str, float, list[str]]:
    effective_matches = [
        match for match in matches if match.license != RIGHTS_RESERVED
    ] or matches
    cosines = {}
    for match in sorted(effective_matches, key=lambda match: -match.dot):
        cosines.setdefault(match.license, match.cosine)
    return " AND ".join(sorted(cosines)), min(cosines.values()), sorted(cosines)


def _match_batches(
    templates: _TemplateIndex, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    result_fields = {
        "license": pa.string(),
        "cosine": pa.float64(),
        "licenses": pa.list_(pa.string()),
    }
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"], ALPHANUMERIC)
        hashes = words.hashes()
        row_indices = words.owners()
        starts, lengths = templates.passages(hashes, row_indices)
        full_matches = templates.matches(hashes, starts, lengths, min_cosine)
        matches_by_passage = {
            passage_id: [match] for passage_id, match in full_matches.items()
        }
        for passage_id, split_points in templates.seams(
            words, hashes, starts, lengths
        ).items():
            boundaries = [
                starts[passage_id],
                *split_points,
                starts[passage_id] + lengths[passage_id],
            ]
            notices = templates.notices(hashes, boundaries, min_cosine)
            if len({notice.license for notice in notices} - {RIGHTS_RESERVED}) > 1:
                matches_by_passage[passage_id] = notices

        matches_by_row = defaultdict(list)
        for passage_id in sorted(matches_by_passage):
            matches_by_row[row_indices[starts[passage_id]]] += matches_by_passage[
                passage_id
            ]
        results = pa.array(
            map(_combine_license_matches, matches_by_row.values()),
            pa.struct(result_fields),
        )
        result_indices = pd.Index(list(matches_by_row), np.int64).get_indexer(
            np.arange(len(batch))
        )
        result_indices = pa.array(result_indices, mask=result_indices < 0)
        output_batch = batch.drop_columns("text")
        for name in result_fields:
            output_batch = output_batch.append_column(
                name, results.field(name).take(result_indices)
            )
        yield output_batch
