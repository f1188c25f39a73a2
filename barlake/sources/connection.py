"""Run a user-supplied download function in a subprocess to enforce a hard timeout.

Python cannot kill a thread, and an abandoned thread keeps its provider connection open. The
function therefore runs in a forked child of the task process, which handles calls sequentially
and is killed and replaced on timeout.
"""

import os
import signal
from collections.abc import Callable
from contextlib import suppress
from multiprocessing import Pipe
from multiprocessing.connection import Connection as PipeEnd

from barlake.sources.pacing import RequestError, format_error, retry_after


class Connection:
    """Runs one call at a time with a timeout of `seconds`. Failures raise `RequestError`."""

    def __init__(self, function: Callable, seconds: float):
        self._function, self._seconds = function, seconds
        self._child: tuple[int, PipeEnd] | None = None

    def call(self, *args: object) -> object:
        self._child = self._child or self._start()
        _, pipe = self._child
        try:
            pipe.send(args)
            message = pipe.recv() if pipe.poll(self._seconds) else None
        except (EOFError, OSError):
            self.close()
            raise RequestError(
                "ChildProcessError: the download function ended its process"
            ) from None
        if message is None:
            self.close()
            raise RequestError(f"TimeoutError: no answer within {self._seconds:g} s")
        result, error = message
        if error:
            raise RequestError(*error)
        return result

    def close(self) -> None:
        """Kill the child process, aborting any in-flight call. The next call forks a new one."""
        if self._child:
            (pid, pipe), self._child = self._child, None
            pipe.close()
            with suppress(ProcessLookupError, ChildProcessError):
                os.kill(pid, signal.SIGKILL)
                os.waitpid(pid, 0)

    def _start(self) -> tuple[int, PipeEnd]:
        parent_conn, child_conn = Pipe()
        if pid := os.fork():
            child_conn.close()
            return pid, parent_conn
        try:
            parent_conn.close()
            self._serve(child_conn)
        finally:
            # The child must not flush the buffers it inherited or return into the task's code.
            os._exit(0)

    def _serve(self, pipe: PipeEnd) -> None:
        signal.signal(signal.SIGALRM, signal.SIG_DFL)
        while True:
            args = pipe.recv()
            # If the task is killed while a call hangs, this alarm terminates the orphaned child.
            signal.setitimer(signal.ITIMER_REAL, 2 * self._seconds + 1)
            try:
                pipe.send((self._function(*args), None))
            except Exception as exc:
                pipe.send((None, (format_error(exc), retry_after(exc))))
            signal.setitimer(signal.ITIMER_REAL, 0)
