"""Configuration for near-duplicate document detection."""

from dataclasses import dataclass

from platewise.llm.superminhash import bands_needed


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. The number of bands, each of ``band_size`` values, is chosen
    so that a pair exactly at the threshold matches in at least ``agreeing_bands`` of them, with a
    false negative rate of at most ``miss_chance``. The rate is far lower for more similar pairs.
    Requiring several matching bands filters out, at linear cost, most documents that only share a
    passage. ``block_weight`` limits memory use without affecting recall.
    """

    percent: int = 80
    shingle_words: int = 5
    band_size: int = 5
    agreeing_bands: int = 3
    miss_chance: float = 1e-6
    block_weight: int = 1 << 20

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    @property
    def signature_length(self) -> int:
        threshold = self.percent / 100
        band_size = self.band_size
        return band_size * bands_needed(
            threshold, band_size, self.agreeing_bands, self.miss_chance
        )

    def links(self, intersection_size, size_sum):
        """Return whether two shingle sets meet the Jaccard threshold. Accepts arrays or columns."""
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)
