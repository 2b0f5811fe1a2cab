"""MinHash signatures of word shingles, and pairwise comparison of the documents in a tile."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from dialbook.llm.ragged import to_binary
from dialbook.llm.words import WHITE_SPACE, ngram_hashes, split_words

_SHINGLES_PER_STEP = 512

# Prune a pair only if its signature agreement is this many standard deviations below the threshold.
_MAX_STD_DEVIATIONS = 6


@dataclass(frozen=True)
class MinHash:
    """The near-duplicate similarity threshold and the MinHash LSH parameters.

    A pair with Jaccard similarity ``s`` shares no band with probability
    ``(1 - s ** rows) ** bands``. With the defaults, that false negative rate is one in eight
    million at 80 percent similarity, and far lower above it.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    rows: int = 5
    seed: int = 0

    def sign(self, texts: pa.Array) -> dict:
        """Return each text's ``n_shingles``, ``signature`` and 128-bit set ``fingerprint``."""
        num_hashes = self.bands * self.rows
        # Multiply-add hashing modulo 2 ** 32; an odd multiplier makes each function a permutation.
        multipliers, addends = np.random.default_rng(self.seed).integers(
            0, 1 << 32, (2, num_hashes), "u4"
        )
        multipliers |= 1
        signatures = np.full((len(texts), num_hashes), np.iinfo(np.uint32).max, "<u4")
        counts, fingerprints = [], []
        for signature, shingle_hashes in zip(signatures, self.hashed_sets(texts)):
            counts.append(len(shingle_hashes))
            fingerprints.append(xxhash.xxh3_128_digest(shingle_hashes))
            keys = shingle_hashes.astype(np.uint32)[:, None]
            for start in range(0, len(shingle_hashes), _SHINGLES_PER_STEP):
                hashed = keys[start : start + _SHINGLES_PER_STEP] * multipliers
                hashed += addends
                np.minimum(signature, hashed.min(axis=0), out=signature)
        packed = to_binary(signatures.ravel(), np.arange(len(texts) + 1) * num_hashes)
        return {"n_shingles": counts, "fingerprint": fingerprints, "signature": packed}

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct 64-bit hashes of each text's shingles, in ascending order."""
        words = split_words(texts, WHITE_SPACE)
        shingles, offsets = ngram_hashes(
            words.hashes(), words.counts, self.shingle_words, True
        )
        for start, stop in pairwise(offsets):
            hashes = np.sort(shingles[start:stop])
            yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def shingles(self, text: str) -> set[bytes]:
        """Return the full set of unhashed shingles of a non-blank text."""
        words = text.encode().lower().split()
        size = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[shift:] for shift in range(size)))))

    def links(
        self, probes: list[dict], targets: list[dict]
    ) -> Iterator[tuple[int, int]]:
        """Yield verified edges between probes and targets in different components.

        Pairs already connected by other edges are skipped, so the result is a spanning forest
        rather than all matching pairs.
        """
        get_shingles, parents = cache(self.shingles), {}

        def find_root(component: int) -> int:
            while component in parents:
                component = parents[component]
            return component

        for probe, target in self._likely_pairs(probes, targets):
            roots = find_root(probe["component"]), find_root(target["component"])
            if roots[0] != roots[1]:
                probe_set = get_shingles(probe["text"])
                target_set = get_shingles(target["text"])
                overlap = len(probe_set & target_set)
                if 100 * overlap >= self.min_percent * (
                    len(probe_set) + len(target_set) - overlap
                ):
                    parents[max(roots)] = min(roots)
                    yield probe["component"], target["component"]

    def _likely_pairs(
        self, probes: list[dict], targets: list[dict]
    ) -> Iterator[tuple[dict, dict]]:
        """Yield candidate pairs with similar signatures, except those sharing an earlier band."""
        num_hashes = self.bands * self.rows
        threshold = self.min_percent / 100
        min_matches = num_hashes * threshold - _MAX_STD_DEVIATIONS * math.sqrt(
            num_hashes * threshold * (1 - threshold)
        )
        signatures = np.frombuffer(
            b"".join(target["signature"] for target in targets), "<u4"
        )
        signatures = signatures.reshape(len(targets), num_hashes)
        for probe in probes:
            matches = signatures == np.frombuffer(probe["signature"], "<u4")
            candidates = np.flatnonzero(matches.sum(axis=1) >= min_matches)
            earlier_bands = matches[candidates].reshape(
                len(candidates), self.bands, self.rows
            )[:, : probe["band"]]
            for target_idx in candidates[~earlier_bands.all(axis=2).any(axis=1)]:
                yield probe, targets[target_idx]
