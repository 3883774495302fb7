"""Streaming jobs over message topics and landing folders (Structured Streaming).

Every job keeps its progress and state in a checkpoint folder, so a restart resumes
where it stopped and repeats nothing. The same DataFrame transforms serve batch and
streaming: a stream is a ``readStream`` source passed through the operators of
:mod:`marketstar.operators`.
"""
