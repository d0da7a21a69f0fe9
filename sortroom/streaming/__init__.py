"""Streaming services that update a workspace as files arrive in a folder.

None of them uses a watermark: emails are valid regardless of age, so late data is never dropped.
"""
