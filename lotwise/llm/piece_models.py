"""Load SentencePiece model files and derive merge ranks from BPE models."""

from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO

from sentencepiece import SentencePieceProcessor

from lotwise.llm.tokenizing import tokenizer_path
from lotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECE, _PIECE_TYPE = 1, 3
_TRAINER_SPEC = 2
_MODEL_TYPE = 3
_BYTE_FALLBACK = 35
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_BPE_MODEL_TYPE = 2

# Protobuf wire types: varint, and the byte size of each fixed-width type.
_VARINT_WIRE_TYPE = 0
_FIXED_BYTES_BY_WIRE_TYPE = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModelFile:
    """The contents of a ``sentencepiece`` model file, serialized to executors with the tasks."""

    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "PieceModelFile":
        """Read the file. Relative names resolve against ``folder`` (default ``$TOKENIZER_DIR``)."""
        return cls(tokenizer_path(name, folder).read_bytes())

    def load(self) -> SentencePieceProcessor:
        """Create a ``SentencePieceProcessor`` from the model."""
        return SentencePieceProcessor(model_proto=self.content)

    def piece_ranks(self) -> dict[str, float]:
        """Return the merge rank of each normal piece.

        Any two symbols that concatenate to a piece may be merged into it. Raises ``ValueError`` if
        the model's tokens cannot be derived from BPE merges and byte fallback alone.
        """
        processor = self.load()
        piece_types = []
        trainer_spec = {}
        for field_number, value in _iter_protobuf_fields(self.content):
            if field_number == _PIECE:
                piece_types.append(
                    dict(_iter_protobuf_fields(value)).get(_PIECE_TYPE, _NORMAL)
                )
            elif field_number == _TRAINER_SPEC:
                trainer_spec.update(_iter_protobuf_fields(value))
        if trainer_spec.get(_MODEL_TYPE) != _BPE_MODEL_TYPE or not trainer_spec.get(
            _BYTE_FALLBACK
        ):
            raise ValueError(
                "only BPE models with byte fallback can be counted by their merges"
            )
        ranks = {
            processor.id_to_piece(piece_id): -processor.get_score(piece_id)
            for piece_id, piece_type in enumerate(piece_types)
            if piece_type == _NORMAL
        }
        if {_USER_DEFINED, _UNUSED} & set(piece_types) or not set(
            "".join(ranks)
        ) <= ranks.keys():
            raise ValueError(
                "the model has pieces that don't come from merging its characters"
            )
        return ranks


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each field's number and value. SentencePiece doesn't expose model or piece types."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == _VARINT_WIRE_TYPE:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                _FIXED_BYTES_BY_WIRE_TYPE.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    continuation_bit, low_bits = divmod(stream.read(1)[0], 128)
    return low_bits + 128 * _read_varint(stream) if continuation_bit else low_bits
