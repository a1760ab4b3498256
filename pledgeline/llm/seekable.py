"""The seekable Zstandard format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard decoder can read the file as a regular stream.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers, and struct formats for the seek table's header, entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = "<II"
_ENTRY = "<II"
_ENTRY_WITH_CHECKSUM = "<III"
_FOOTER = "<IBI"
_CHECKSUM_FLAG = 0x80


def build_seek_table(frame_sizes: Sequence[tuple[int, int]]) -> bytes:
    """Serialize the trailing seek table from each frame's (compressed, decompressed) sizes."""
    entries = b"".join(struct.pack(_ENTRY, *sizes) for sizes in frame_sizes)
    body = entries + struct.pack(_FOOTER, len(frame_sizes), 0, _SEEKABLE_MAGIC)
    return struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(body)) + body


class SeekableReader:
    """Random-access reader that locates the frames of an open file through its seek table."""

    def __init__(self, file: BinaryIO) -> None:
        footer_size = struct.calcsize(_FOOTER)
        file.seek(-footer_size, 2)
        num_frames, flags, magic = struct.unpack(_FOOTER, file.read(footer_size))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file does not end in a seek table")
        entry_format = _ENTRY_WITH_CHECKSUM if flags & _CHECKSUM_FLAG else _ENTRY
        table_size = num_frames * struct.calcsize(entry_format)
        file.seek(-footer_size - table_size, 2)
        entries = struct.iter_unpack(entry_format, file.read(table_size))
        self._starts = [0, *accumulate(sizes[0] for sizes in entries)]
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame. A corrupt frame fails checksum validation."""
        start, end = self._starts[index : index + 2]
        self._file.seek(start)
        return self._decompressor.decompress(self._file.read(end - start))
