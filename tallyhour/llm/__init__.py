"""Operators that prepare a text corpus for training language models.

| Module            | What it does                                                        |
| ----------------- | ------------------------------------------------------------------- |
| `quality`         | scores texts with a model trained on trusted and unlabelled text    |
| `toxicity`        | scores texts with a CNN and applies per-language thresholds         |
| `language`        | identifies languages with character-level language models           |
| `simhash`         | groups near duplicates                                              |
| `decontamination` | finds documents that contain benchmark items, even if reordered     |
| `pseudonyms`      | replaces personal numbers and dates with keyed pseudonyms           |
| `mixing`          | upsamples and downsamples sources to match target weights           |
| `sharding`        | range-partitions records into shards of equal size                  |
| `token_shards`    | writes and reads grammar-compressed token ids                       |
| `neighbours`      | finds the nearest embeddings by cosine similarity                   |

The remaining modules are helpers for these. The rest of the library does not depend on this package.
"""
