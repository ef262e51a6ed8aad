"""An object cache that persists across tasks in a Python worker, which shares executor memory with the JVM."""

from collections.abc import Callable, Hashable

import pyarrow as pa

_cache: dict[Hashable, object] = {}
_accessed_keys: set[Hashable] = set()


def kept[Key: Hashable, Value](factory: Callable[[Key], Value], key: Key) -> Value:
    """Return `factory(key)`, cached for as long as consecutive tasks keep accessing it."""
    if (factory, key) not in _cache:
        _cache[factory, key] = factory(key)
    _accessed_keys.add((factory, key))
    return _cache[factory, key]


def evict_unused() -> None:
    """Evict entries not accessed since the last call, and release freed memory to the operating system."""
    for stale_key in _cache.keys() - _accessed_keys:
        del _cache[stale_key]
    _accessed_keys.clear()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
