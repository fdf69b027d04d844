import base64
import os

import pytest


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
