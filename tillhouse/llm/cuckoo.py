"""One shard of a digest index: a cuckoo filter and the keys needed to rebuild it.

Based on Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014).
"""

from array import array
from collections.abc import Iterator

DIGEST_BYTES = 32
SLOTS_PER_BUCKET = 4
INITIAL_BUCKETS = 64
MAX_EVICTIONS = 100
EMPTY_SLOT = 0


class CuckooFilter:
    """Stores a 16-bit fingerprint of each digest in one of two buckets. The number of buckets is a power of two.

    There are no false negatives, and the false positive rate is about 1 in 8,000.
    """

    def __init__(self, fingerprints: bytes):
        self.fingerprints = array("H", fingerprints)
        self._mask = len(self.fingerprints) // SLOTS_PER_BUCKET - 1

    def matches(self, digest: bytes) -> list[int]:
        """Return the candidate slots whose fingerprint matches the digest."""
        fingerprint, bucket = self.place_of(digest)
        slots = (
            *self.slots(bucket),
            *self.slots(self.other_bucket(bucket, fingerprint)),
        )
        return [slot for slot in slots if self.fingerprints[slot] == fingerprint]

    def place_of(self, digest: bytes) -> tuple[int, int]:
        """Return the digest's fingerprint and primary bucket."""
        return int.from_bytes(digest[:2]) or 1, int.from_bytes(digest[2:8]) & self._mask

    def other_bucket(self, bucket: int, fingerprint: int) -> int:
        """Return a fingerprint's alternate bucket, given either of its two buckets."""
        return (bucket ^ (fingerprint * 0x9E3779B97F4A7C15 >> 32)) & self._mask

    @staticmethod
    def slots(bucket: int) -> range:
        """Return the slot indices of a bucket."""
        return range(bucket * SLOTS_PER_BUCKET, (bucket + 1) * SLOTS_PER_BUCKET)


class LiveDigests:
    """A cuckoo filter that also stores each slot's full digest and a reference count of its live documents."""

    def __init__(self, buckets: int = INITIAL_BUCKETS):
        self._clear(buckets * SLOTS_PER_BUCKET)

    @classmethod
    def restore(
        cls, fingerprints: bytes, digests: bytes, counts: bytes
    ) -> "LiveDigests":
        """Deserialize a shard from the output of ``stored``."""
        shard = cls(len(fingerprints) // 2 // SLOTS_PER_BUCKET)
        shard.filter = CuckooFilter(fingerprints)
        occupied = (
            slot
            for slot, fingerprint in enumerate(shard.filter.fingerprints)
            if fingerprint != EMPTY_SLOT
        )
        for slot, start, count in zip(
            occupied,
            range(0, len(digests), DIGEST_BYTES),
            array("q", counts),
            strict=True,
        ):
            shard._entries[slot] = (digests[start : start + DIGEST_BYTES], count)
        return shard

    def stored(self) -> tuple[bytes, bytes, bytes]:
        """Serialize the filter's fingerprints, and the digests and counts of its occupied slots."""
        digests = b"".join(digest for digest, _ in self)
        counts = array("q", (count for _, count in self))
        return self.filter.fingerprints.tobytes(), digests, counts.tobytes()

    def __iter__(self) -> Iterator[tuple[bytes, int]]:
        return filter(None, self._entries)

    def insert(self, digest: bytes, count: int = 1) -> bool:
        """Insert ``count`` documents with this digest. Return True if the filter reports a hit for any of them."""
        matches = self.filter.matches(digest)
        slot = self._slot_holding(digest, matches)
        if slot is None:
            self._add((digest, count))
        else:
            self._entries[slot] = (digest, self._entries[slot][1] + count)
        return bool(matches) or count > 1

    def delete(self, digest: bytes, count: int = 1) -> None:
        """Remove ``count`` documents, deleting the digest once none remain. An unknown digest is a no-op."""
        slot = self._slot_holding(digest, self.filter.matches(digest))
        if slot is None:
            return
        remaining = self._entries[slot][1] - count
        if remaining > 0:
            self._entries[slot] = (digest, remaining)
        else:
            self.filter.fingerprints[slot], self._entries[slot] = EMPTY_SLOT, None

    def _slot_holding(self, digest: bytes, matches: list[int]) -> int | None:
        return next(
            (slot for slot in matches if self._entries[slot][0] == digest), None
        )

    def _add(self, entry: tuple[bytes, int]) -> None:
        """Insert the entry, evicting others to their alternate bucket if needed. On overflow, double the capacity."""
        fingerprints = self.filter.fingerprints
        entries = self._entries
        fingerprint, bucket = self.filter.place_of(entry[0])
        for eviction in range(MAX_EVICTIONS):
            alt_bucket = self.filter.other_bucket(bucket, fingerprint)
            for slot in (*self.filter.slots(bucket), *self.filter.slots(alt_bucket)):
                if fingerprints[slot] == EMPTY_SLOT:
                    fingerprints[slot], entries[slot] = fingerprint, entry
                    return
            bucket = alt_bucket
            slot = self.filter.slots(alt_bucket)[
                (fingerprint + eviction) % SLOTS_PER_BUCKET
            ]
            fingerprint, fingerprints[slot] = fingerprints[slot], fingerprint
            entry, entries[slot] = entries[slot], entry
        # Fingerprints lack the extra bucket index bit that a larger filter needs, so rebuild from the full digests.
        all_entries = [*self, entry]
        self._clear(2 * len(entries))
        for pending_entry in all_entries:
            self._add(pending_entry)

    def _clear(self, num_slots: int) -> None:
        self.filter = CuckooFilter(bytes(2 * num_slots))
        self._entries: list[tuple[bytes, int] | None] = [None] * num_slots
