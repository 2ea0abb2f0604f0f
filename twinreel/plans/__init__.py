"""Reports over the event history, declared as lazy DataFrame plans."""
