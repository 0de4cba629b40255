import io
import uuid

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from ingestgate.llm import token_files
from ingestgate.llm.token_files import TokenFile, TokenFileWriter, read_token_files, write_token_files
from ingestgate.session import fresh_work_dir


def example_file(monkeypatch) -> tuple[bytes, np.ndarray]:
    monkeypatch.setattr(token_files, "FRAME_TOKENS", 10)
    out, ids = io.BytesIO(), np.arange(100, dtype=np.uint32)
    writer = TokenFileWriter(out)
    writer.write(pa.array([5, 6, 7, 8]), ids[:60], np.array([0, 4, 8, 50, 60]))
    writer.write(pa.array([9]), ids[60:], np.array([0, 40]))
    writer.finish()
    return out.getvalue(), ids


def test_one_document_needs_one_frame(monkeypatch):
    data, ids = example_file(monkeypatch)
    file = TokenFile(io.BytesIO(data))
    assert len(file.frames) == 4
    unpacked = []
    monkeypatch.setattr(TokenFile, "frame", lambda self, k, frame=TokenFile.frame: unpacked.append(k) or frame(self, k))
    assert file.document(6).tolist() == ids[4:8].tolist()
    assert file.document(9).tolist() == ids[60:].tolist()
    assert unpacked == [0, 3]
    with pytest.raises(KeyError):
        file.document(1)


def test_other_tools_unpack_the_ids(monkeypatch):
    data, ids = example_file(monkeypatch)
    with zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True) as reader:
        assert reader.read() == ids.tobytes()


def test_damage_is_found(monkeypatch):
    data, _ = example_file(monkeypatch)
    file = TokenFile(io.BytesIO(data))
    file.frames = file.frames.copy()
    file.frames[0, 2] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        file.frame(0)


def test_round_trip_in_id_order(spark, tokenizer_dir, odd_texts):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    rows = [((i * 5) % len(odd_texts), t, 1) for i, t in enumerate(odd_texts)]
    folder = fresh_work_dir(spark, "token-files")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4), folder, path)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.id)
    tokenizer, start = Tokenizer.from_file(path), 0
    assert len(got) == len(rows)
    for (doc_id, text, _), row in zip(sorted(rows, key=lambda r: r[0]), got, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)


def test_no_documents(spark, tokenizer_dir):
    folder = fresh_work_dir(spark, f"empty-{uuid.uuid4().hex}")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, f"{tokenizer_dir}/byte_bpe_50k.json")
    assert read_token_files(spark, folder).collect() == []
