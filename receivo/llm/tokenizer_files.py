"""Tokenizer files, read where the job starts and sent to the workers.

The files are a few megabytes, whatever the size of the corpus. A worker builds
a tokenizer once and keeps it for all its tasks.
"""

from __future__ import annotations

import base64
import hashlib
import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

# Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_BUILT: dict = {}


def send_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file with its digest."""
    with open(path, "rb") as f:
        data = f.read()
    return spark.sparkContext.broadcast((hashlib.sha256(data).hexdigest(), data))


def default_path(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def json_tokenizer(source: Broadcast):
    """The `tokenizers` tokenizer of a broadcast JSON file."""
    key, data = source.value
    if key not in _BUILT:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        _BUILT[key] = Tokenizer.from_str(data.decode())
    return _BUILT[key]


def rank_encoding(source: Broadcast):
    """The `tiktoken` encoding of a broadcast rank file, without special tokens."""
    key, data = source.value
    if key not in _BUILT:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
        _BUILT[key] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _BUILT[key]
