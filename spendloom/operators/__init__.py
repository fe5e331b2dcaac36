"""Generic DataFrame transforms, independent of the purchasing domain."""
