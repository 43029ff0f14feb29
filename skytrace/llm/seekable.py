"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table lists the frame sizes. It is stored in a skippable frame, so any Zstandard tool can
read the file as a regular stream.
"""

import itertools
import struct

import pyarrow as pa
import zstandard

# Magic numbers and little-endian layouts of the seekable format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER = "<II"
_ENTRY = "<II"
_FOOTER = "<IBI"
_ENTRY_WITH_CHECKSUM = "<II4x"
_HAS_CHECKSUMS = 0x80


class SeekableWriter:
    """Appends frames to a stream, holding only their sizes in memory."""

    def __init__(self, stream: pa.NativeFile, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def add_frame(self, content: bytes) -> int:
        """Compress and write ``content`` as an independent frame, and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def write_seek_table(self) -> None:
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        table = b"".join([*self._entries, footer])
        self._stream.write(
            struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(table)) + table
        )


class SeekableReader:
    """Loads the seek table once, then fetches any frame with a single range read."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_bytes = struct.calcsize(_FOOTER)
        table_end = file.size() - footer_bytes
        footer = (
            file.read_at(footer_bytes, table_end)
            if table_end >= 0
            else bytes(footer_bytes)
        )
        num_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        entry_fmt = _ENTRY_WITH_CHECKSUM if flags & _HAS_CHECKSUMS else _ENTRY
        table_bytes = num_frames * struct.calcsize(entry_fmt)
        entries = struct.iter_unpack(
            entry_fmt, file.read_at(table_bytes, table_end - table_bytes)
        )
        self._starts = [0, *itertools.accumulate(size for size, _ in entries)]

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of a frame, verified against its checksum."""
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
