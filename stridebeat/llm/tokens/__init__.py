"""Text tokenization, sequence packing and compact storage of token ids."""
